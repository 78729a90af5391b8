-- uses: archive_columns
WITH lost AS (
    SELECT survey_id, pergunta_normalizada, list_sort(list(DISTINCT wave_no)) AS present,
           string_agg(wave_no || ':' || coluna_original, ' | ' ORDER BY wave_no, column_no) AS colunas_originais
    FROM archive_columns WHERE status = 'incomplete' AND waves_with_key = wave_count - 1 GROUP BY ALL
)
SELECT survey_id, pergunta_normalizada, wave_no AS missing_wave_no, array_to_string(present, ',') AS waves_present,
       colunas_originais,
       (row_number() OVER (PARTITION BY survey_id ORDER BY wave_no > present[1],
           pergunta_normalizada))::INTEGER AS ordem
FROM lost JOIN archive_waves USING (survey_id)
WHERE NOT list_contains(present, wave_no)
