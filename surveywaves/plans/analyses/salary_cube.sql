-- uses: silver_rows
SELECT lpad(bin(31 - grouping(ano_pesquisa, nivel, cargo, regiao, genero)), 5, '0') AS grouped_by,
       ano_pesquisa, nivel, cargo, regiao, genero,
       count(*) AS n, count(salario) AS salary_count, quantile_disc(salario, 0.5) AS mediana, avg(salario) AS media
FROM silver_rows GROUP BY CUBE (ano_pesquisa, nivel, cargo, regiao, genero) HAVING n >= 30
