-- uses: silver_rows
SELECT *, floor(1000 * n / sum(n) OVER (PARTITION BY ano_pesquisa) + 0.5) / 10 AS percentual
FROM (SELECT ano_pesquisa, genero, count(*) AS n FROM silver_rows GROUP BY ALL)
