-- uses: declared_records
WITH gaps AS (
    SELECT ano_pesquisa, invite_id, submitted_at, response_id,
           epoch_us(submitted_at)
               - epoch_us(lag(submitted_at) OVER (PARTITION BY ano_pesquisa, invite_id ORDER BY submitted_at)) AS gap
    FROM declared_records WHERE age = 1 AND invite_id IS NOT NULL AND submitted_at IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY ano_pesquisa, invite_id ORDER BY submitted_at) AS run
    FROM gaps
)
SELECT ano_pesquisa, invite_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at,
       count(*) AS response_count, min(response_id) AS first_response_id
FROM runs GROUP BY ano_pesquisa, invite_id, run HAVING count(*) >= 3
