-- uses: upload_records, upload_header_check, question_columns
WITH places AS (
    SELECT upload_id, ano_pesquisa, pergunta, list_position(fields, coluna_original) AS place
    FROM upload_header_check JOIN csv_uploads USING (upload_id) JOIN upload_records USING (upload_id)
    LEFT JOIN question_columns USING (ano_pesquisa)
    WHERE status IN ('ok', 'reordered') AND record_no = 0
), answers AS (
    SELECT upload_id, record_no, ano_pesquisa, pergunta, nullif(fields[place], '') AS resposta
    FROM places JOIN upload_records USING (upload_id) WHERE record_no > 0
)
SELECT upload_id, record_no, ano_pesquisa,
       max(resposta) FILTER (pergunta = 'id') AS id,
       max(resposta) FILTER (pergunta = 'nivel') AS nivel,
       max(resposta) FILTER (pergunta = 'faixa salarial') AS faixa_salarial,
       max(resposta) FILTER (pergunta = 'modelo_trabalho') AS modelo_trabalho,
       count(resposta)::INTEGER AS answered
FROM answers GROUP BY ALL
