-- uses: silver_rows
SELECT nivel, genero, count(*) AS n FROM silver_rows GROUP BY ALL
