-- uses: declared_records, silver_answers
-- One row per record with its main answers. `age` is 1 for the current version of a response.
WITH main AS (
    SELECT response_id, age, count(resposta) AS answers,
           max(resposta) FILTER (pergunta = 'id') AS id,
           max(resposta) FILTER (pergunta = 'genero') AS genero,
           max(resposta) FILTER (pergunta = 'nivel') AS nivel,
           max(resposta) FILTER (pergunta = 'faixa salarial') AS faixa_salarial,
           max(resposta) FILTER (pergunta = 'regiao onde mora') AS regiao,
           max(resposta) FILTER (pergunta = 'cargo atual') AS cargo,
           max(resposta) FILTER (pergunta = 'nivel de ensino') AS ensino,
           max(resposta) FILTER (pergunta = 'modelo_trabalho') AS modelo_trabalho,
           max(resposta) FILTER (pergunta = 'comentario livre') AS comentario_livre
    FROM silver_answers GROUP BY ALL
)
SELECT * EXCLUDE (cells, answers), coalesce(answers, 0)::INTEGER AS answered, band_value AS salario
FROM declared_records LEFT JOIN main USING (response_id, age) LEFT JOIN salary_bands ON band_label = faixa_salarial
