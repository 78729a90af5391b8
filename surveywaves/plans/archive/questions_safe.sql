-- uses: archive_columns
WITH safe AS (
    SELECT *, first_value(column_no) OVER (PARTITION BY survey_id, pergunta_normalizada ORDER BY wave_no) AS first_place
    FROM archive_columns WHERE status = 'safe'
)
SELECT survey_id, wave_id, pergunta_normalizada, 'c' || column_no AS coluna_bronze,
       (dense_rank() OVER (PARTITION BY survey_id ORDER BY first_place))::INTEGER AS silver_no
FROM safe
