-- uses: header_columns
-- Every header with the status of its key within its survey.
WITH surveys AS (
    SELECT survey_id, count(*)::INTEGER AS wave_count FROM archive_waves GROUP BY ALL
    UNION ALL
    SELECT NULL, count(*)::INTEGER FROM wave_headers
), counted AS (
    SELECT c.*, wave_count, count(*) OVER (PARTITION BY c.survey_id, wave_id, pergunta_normalizada) AS in_wave
    FROM header_columns c JOIN surveys s ON c.survey_id IS NOT DISTINCT FROM s.survey_id
)
SELECT *, count(DISTINCT wave_id) OVER same_key AS waves_with_key,
       CASE WHEN pergunta_normalizada = '' THEN 'blank'
            WHEN waves_with_key < wave_count THEN 'incomplete'
            WHEN max(in_wave) OVER same_key > 1 THEN 'ambiguous'
            ELSE 'safe' END AS status
FROM counted
WINDOW same_key AS (PARTITION BY survey_id, pergunta_normalizada)
