-- uses: archive_columns
SELECT wave_id, column_no, codigo, texto, fits FROM archive_columns
