-- uses: archive_columns
WITH pairs AS (
    SELECT wave_id, survey_id, lag(wave_id) OVER (PARTITION BY survey_id ORDER BY wave_no) AS previous_wave_id
    FROM archive_waves QUALIFY previous_wave_id IS NOT NULL
), sides AS (
    SELECT p.wave_id, c.wave_id = p.wave_id AS is_new, column_no, codigo, pergunta_normalizada
    FROM (SELECT wave_id, unnest([wave_id, previous_wave_id]) AS member FROM pairs) p
    JOIN archive_columns c ON c.wave_id = member WHERE status <> 'blank'
), by_key AS (
    SELECT wave_id, bool_and(is_new) AS added, NOT bool_or(is_new) AS removed, count(DISTINCT is_new) = 2 AS kept,
           kept AND count(*) = 2 AND count(DISTINCT column_no) = 2 AS moved,
           kept AND count(*) = 2 AND count(DISTINCT codigo) = 2 AS recoded
    FROM sides GROUP BY wave_id, pergunta_normalizada
), by_code AS (
    SELECT wave_id, count(*) = 2 AND count(DISTINCT is_new) = 2 AND count(DISTINCT pergunta_normalizada) = 2 AS reused
    FROM sides GROUP BY wave_id, codigo
)
SELECT wave_id, survey_id, previous_wave_id,
       (count(*) FILTER (added))::INTEGER AS added, (count(*) FILTER (removed))::INTEGER AS removed,
       (count(*) FILTER (kept))::INTEGER AS kept, (count(*) FILTER (moved))::INTEGER AS moved,
       (count(*) FILTER (recoded))::INTEGER AS recoded, (count(*) FILTER (reused))::INTEGER AS codes_reused
FROM pairs LEFT JOIN (FROM by_key UNION ALL BY NAME FROM by_code) USING (wave_id)
GROUP BY ALL
