-- uses: declared_records, question_columns
-- Silver in long form, null answers included.
SELECT response_id, age, ano_pesquisa, pergunta, nullif(cells[column_no + 1], '') AS resposta,
       AS_NUMBER(resposta) AS number
FROM declared_records JOIN question_columns USING (ano_pesquisa)
