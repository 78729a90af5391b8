-- uses: silver_rows
SELECT ano_pesquisa, nivel, quantile_disc(salario, 0.5) AS mediana, avg(salario) AS media, count(salario) AS n
FROM silver_rows GROUP BY ALL
