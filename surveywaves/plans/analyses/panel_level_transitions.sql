-- uses: silver_rows, previous_waves
WITH invited AS (SELECT * FROM silver_rows WHERE age = 1 AND invite_id IS NOT NULL),
personal AS (
    SELECT * FROM invited
    WHERE invite_id NOT IN (SELECT invite_id FROM invited GROUP BY invite_id, ano_pesquisa HAVING count(*) > 1)
)
SELECT earlier.ano_pesquisa, earlier.genero, earlier.nivel AS from_nivel, later.invite_id IS NOT NULL AS returned,
       later.nivel AS to_nivel, count(*) AS n
FROM personal earlier JOIN previous_waves next ON next.previous = earlier.ano_pesquisa
LEFT JOIN personal later ON later.invite_id = earlier.invite_id AND later.ano_pesquisa = next.ano_pesquisa
GROUP BY ALL
