-- uses: archive_columns
SELECT survey_id, wave_id, pergunta_normalizada, count(*)::INTEGER AS ocorrencias,
       string_agg(column_no, ',' ORDER BY column_no) AS column_nos
FROM archive_columns WHERE status = 'ambiguous' AND in_wave > 1 GROUP BY ALL
