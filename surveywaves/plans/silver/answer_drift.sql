-- uses: silver_answers
WITH counted AS (
    SELECT pergunta, ano_pesquisa, number, CASE WHEN number IS NULL THEN resposta END AS label, count(*) AS n
    FROM silver_answers WHERE resposta IS NOT NULL AND pergunta NOT IN ('id', 'comentario livre') GROUP BY ALL
), pairs AS (
    SELECT ano_pesquisa AS wave, lag(ano_pesquisa) OVER (ORDER BY wave_no) AS previous FROM wave_headers
), compared AS (
    SELECT pergunta, wave, coalesce(sum(n) FILTER (ano_pesquisa = wave), 0) AS now,
           coalesce(sum(n) FILTER (ano_pesquisa = previous), 0) AS before
    FROM counted JOIN pairs ON ano_pesquisa IN (wave, previous) GROUP BY pergunta, wave, number, label
), totals AS (
    SELECT pergunta, wave, sum(now)::BIGINT AS answers, sum(before)::BIGINT AS previous_answers FROM compared
    GROUP BY ALL
)
SELECT pergunta, wave AS ano_pesquisa, answers, previous_answers,
       sum(abs(now / answers - before / previous_answers)) / 2 AS distance
FROM compared JOIN totals USING (pergunta, wave) WHERE answers > 0 AND previous_answers > 0 GROUP BY ALL
