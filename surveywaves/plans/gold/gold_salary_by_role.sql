-- uses: question_columns, silver_rows
SELECT cargo AS cargo_atual, quantile_disc(salario, 0.5) AS mediana, count(*) AS n
FROM silver_rows WHERE 'cargo atual' IN (SELECT pergunta FROM question_columns) GROUP BY ALL HAVING n >= 30
