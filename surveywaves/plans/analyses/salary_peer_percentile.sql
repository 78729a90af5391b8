-- uses: silver_rows
SELECT response_id, salario AS salario_estimado, count(*) OVER peers AS peer_count,
       quantile_disc(salario, 0.5) OVER peers AS peer_median,
       (rank() OVER (peers ORDER BY salario) - 1 + count(*) OVER (peers ORDER BY salario)) / 2 / peer_count AS standing
FROM silver_rows WHERE age = 1 AND salario IS NOT NULL AND cargo IS NOT NULL AND nivel IS NOT NULL
WINDOW peers AS (PARTITION BY ano_pesquisa, cargo, nivel)
