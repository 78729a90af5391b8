-- uses: flag_answers, previous_waves
WITH rates AS (
    SELECT pergunta, ano_pesquisa, count(*) AS answers, count(*) FILTER (number = 1) AS yes_count,
           yes_count / answers AS rate
    FROM flag_answers GROUP BY pergunta, ano_pesquisa
)
SELECT now.*, sqrt(now.rate * (1 - now.rate) / now.answers) AS std_error, now.rate - before.rate AS rate_change
FROM rates now JOIN previous_waves USING (ano_pesquisa)
LEFT JOIN rates before ON before.ano_pesquisa = previous AND before.pergunta = now.pergunta
