-- uses: silver_answers
WITH closed AS (SELECT pergunta FROM silver_answers GROUP BY ALL HAVING count(DISTINCT resposta) <= 100),
crossed AS (
    SELECT a.ano_pesquisa, a.pergunta, a.resposta, b.pergunta AS banner, b.resposta AS banner_answer, count(*) AS n
    FROM silver_answers a JOIN silver_answers b USING (response_id, age)
    WHERE a.pergunta IN (FROM closed) AND b.pergunta IN ('nivel', 'genero', 'regiao onde mora')
        AND a.pergunta <> b.pergunta
      AND a.resposta IS NOT NULL AND b.resposta IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(n) OVER (PARTITION BY ano_pesquisa, pergunta, banner, banner_answer))::BIGINT AS base FROM crossed
