-- uses: silver_rows
WITH kept AS (
    SELECT ano_pesquisa, nivel, salario, genero = 'Feminino' AS woman,
           avg(salario) FILTER (genero = 'Masculino' AND cargo IS NOT NULL)
               OVER (PARTITION BY ano_pesquisa, nivel, cargo) AS mens_mean
    FROM silver_rows WHERE salario IS NOT NULL AND nivel IS NOT NULL AND genero IN ('Feminino', 'Masculino')
)
SELECT ano_pesquisa, nivel, count(*) FILTER (woman) AS n_women, count(*) FILTER (NOT woman) AS n_men,
       avg(salario) FILTER (woman) / avg(salario) FILTER (NOT woman) AS raw_ratio,
       sum(salario) FILTER (woman AND mens_mean IS NOT NULL) / sum(mens_mean) FILTER (woman) AS same_role_ratio
FROM kept GROUP BY ALL HAVING n_women > 0 AND n_men > 0
