-- uses: declared_columns, silver_answers
WITH pieces AS (
    SELECT response_id, age, ano_pesquisa, unnest(string_split(resposta, ',')) AS piece
    FROM silver_answers WHERE pergunta = 'linguagens em uso'
), named AS (
    SELECT DISTINCT response_id, age, ano_pesquisa, TEXT_KEY(piece) AS pergunta FROM pieces WHERE pergunta <> ''
), bases AS (SELECT ano_pesquisa, count(DISTINCT (response_id, age)) AS base FROM named GROUP BY ALL)
SELECT ano_pesquisa, pergunta AS option_key, count(*) AS listed, base,
       CASE WHEN pergunta IN (SELECT pergunta_normalizada FROM declared_columns WHERE status = 'safe')
            THEN count(*) FILTER (number = 1) END AS confirmed
FROM named JOIN bases USING (ano_pesquisa) LEFT JOIN silver_answers USING (response_id, age, ano_pesquisa, pergunta)
GROUP BY ano_pesquisa, pergunta, base
