-- uses: archive_columns
SELECT survey_id, pergunta_normalizada, wave_count, count(*) AS column_count
FROM archive_columns WHERE status IN ('safe', 'ambiguous') GROUP BY ALL
