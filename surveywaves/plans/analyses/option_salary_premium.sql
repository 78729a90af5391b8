-- uses: flag_answers, silver_rows
SELECT pergunta, nivel, count(*) FILTER (number = 1) AS n_yes, count(*) FILTER (number = 0) AS n_no,
       quantile_disc(salario, 0.5) FILTER (number = 1) AS median_yes,
       quantile_disc(salario, 0.5) FILTER (number = 0) AS median_no,
       avg(salario) FILTER (number = 1) / avg(salario) FILTER (number = 0) AS mean_ratio
FROM flag_answers JOIN silver_rows USING (response_id, age)
WHERE salario IS NOT NULL AND nivel IS NOT NULL GROUP BY ALL HAVING n_yes > 0 AND n_no > 0
