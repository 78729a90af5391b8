-- uses: silver_answers
SELECT ano_pesquisa, pergunta, sum(total)::BIGINT AS row_count, sum(n)::BIGINT AS answers,
       count(resposta) AS distinct_answers,
       max(length(resposta))::INTEGER AS max_length, first(resposta ORDER BY n DESC, resposta) AS top_answer,
       max(n) AS top_count
FROM (SELECT ano_pesquisa, pergunta, resposta, count(*) AS total, count(resposta) AS n FROM silver_answers GROUP BY ALL)
GROUP BY ALL
