-- uses: silver_rows
SELECT (row_number() OVER (ORDER BY step, ano_pesquisa))::INTEGER AS ordem, ano_pesquisa, nivel,
       quantile_disc(salario, 0.5) AS salario_mediano, count(salario) AS respondentes
FROM silver_rows JOIN (VALUES ('Júnior', 1), ('Pleno', 2), ('Sênior', 3)) career(nivel, step) USING (nivel)
GROUP BY step, ano_pesquisa, nivel
