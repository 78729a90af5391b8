-- uses: question_columns, silver_rows
WITH arrivals AS (SELECT year(make_timestamp(epoch_us(received_at)))::INTEGER AS year, cargo, salario FROM silver_rows)
SELECT batch_year, cargo AS cargo_atual, quantile_disc(salario, 0.5) AS mediana, count(*) AS n
FROM arrivals JOIN (SELECT DISTINCT year AS batch_year FROM arrivals) ON year <= batch_year
WHERE 'cargo atual' IN (SELECT pergunta FROM question_columns)
GROUP BY ALL HAVING n >= 30
