-- uses: archive_columns
WITH parents AS (
    SELECT wave_id, codigo, arg_min(pergunta_normalizada, column_no) AS parent_key FROM archive_columns GROUP BY ALL
), options AS (
    SELECT c.*, parent_key
    FROM archive_columns c LEFT JOIN parents p
      ON p.wave_id = c.wave_id AND p.codigo = nullif(regexp_replace(c.codigo, '[._][^._]*$', ''), c.codigo)
    WHERE status = 'ambiguous'
)
SELECT survey_id, wave_id, column_no, pergunta_normalizada, parent_key,
       coalesce(parent_key, '') <> '' AND count(*) OVER same = wave_count
           AND count(DISTINCT wave_id) OVER same = wave_count AS recoverable
FROM options
WINDOW same AS (PARTITION BY survey_id, pergunta_normalizada, parent_key)
