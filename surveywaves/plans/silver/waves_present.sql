-- uses: question_columns, stack_waves
SELECT pergunta, coalesce(string_agg(ano_pesquisa, ',' ORDER BY ano_pesquisa), '') AS anos_presentes,
       count(ano_pesquisa)::INTEGER AS wave_count,
       count(ano_pesquisa) = (SELECT count(*) FROM wave_headers) AS in_all_waves
FROM (SELECT DISTINCT pergunta FROM question_columns)
LEFT JOIN (SELECT DISTINCT pergunta, ano_pesquisa FROM stack_waves) USING (pergunta)
GROUP BY pergunta
