-- uses: silver_rows
SELECT ano_pesquisa, modelo_trabalho, count(*) AS n FROM silver_rows WHERE age = 1 AND modelo_trabalho IS NOT NULL
GROUP BY ALL
