-- uses: declared_records, silver_answers
WITH forms AS (
    SELECT response_id, age, list(resposta ORDER BY pergunta) AS form, count(resposta) AS answers
    FROM silver_answers WHERE pergunta NOT IN ('id', 'duracao em segundos') GROUP BY ALL
)
SELECT min(response_id) AS first_response_id, first(received_at ORDER BY response_id, received_at) AS first_received_at,
       ano_pesquisa, count(*) AS row_count, count(DISTINCT response_id) AS response_count,
       coalesce(max(answers), 0)::INTEGER AS answered
FROM declared_records LEFT JOIN forms USING (response_id, age) GROUP BY ano_pesquisa, form HAVING count(*) > 1
