-- uses: silver_rows
SELECT *, floor(1000 * n / sum(n) OVER (PARTITION BY regiao) + 0.5) / 10 AS percentual
FROM (SELECT regiao, nivel, count(*) AS n FROM silver_rows WHERE regiao IS NOT NULL AND nivel IS NOT NULL GROUP BY ALL)
