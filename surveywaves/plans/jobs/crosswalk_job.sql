-- uses: archive_columns
SELECT survey_id, wave_id, column_no, coluna_original, codigo, pergunta_normalizada, status FROM archive_columns
