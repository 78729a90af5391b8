-- uses: archive_columns
SELECT survey_id, s.wave_count, count(column_no) AS column_count,
       count(DISTINCT pergunta_normalizada) FILTER (status <> 'blank') AS key_count,
       count(DISTINCT pergunta_normalizada) FILTER (status IN ('safe', 'ambiguous')) AS complete_count,
       count(DISTINCT pergunta_normalizada) FILTER (status = 'ambiguous') AS ambiguous_count,
       count(DISTINCT pergunta_normalizada) FILTER (status = 'safe') AS safe_count,
       count(DISTINCT pergunta_normalizada)
           FILTER (status = 'incomplete' AND waves_with_key = s.wave_count - 1) AS candidate_count
FROM (SELECT survey_id, count(*)::INTEGER AS wave_count FROM archive_waves GROUP BY ALL) s
LEFT JOIN archive_columns USING (survey_id)
GROUP BY ALL
