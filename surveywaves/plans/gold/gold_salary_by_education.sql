-- uses: question_columns, silver_rows
SELECT ensino AS nivel_de_ensino, quantile_disc(salario, 0.5) AS mediana, count(*) AS n
FROM silver_rows WHERE 'nivel de ensino' IN (SELECT pergunta FROM question_columns) GROUP BY ALL
