-- uses: classified_columns
SELECT ano_pesquisa, column_no, coluna_original, pergunta_normalizada, status, in_wave
FROM classified_columns JOIN wave_headers USING (wave_no)
WHERE survey_id IS NULL
