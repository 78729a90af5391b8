-- uses: silver_rows
WITH kept AS (
    SELECT ano_pesquisa, salario,
           list_position(['Ensino médio', 'Estudante', 'Graduação', 'Pós-graduação', 'Mestrado', 'Doutorado'],
               ensino) AS degree
    FROM silver_rows WHERE salario IS NOT NULL AND degree IS NOT NULL
), ranked AS (
    SELECT ano_pesquisa,
           rank() OVER (PARTITION BY ano_pesquisa ORDER BY degree)
               + (count(*) OVER (PARTITION BY ano_pesquisa, degree) - 1) / 2 AS x,
           rank() OVER (PARTITION BY ano_pesquisa ORDER BY salario)
               + (count(*) OVER (PARTITION BY ano_pesquisa, salario) - 1) / 2 AS y
    FROM kept
)
SELECT ano_pesquisa, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rho
FROM ranked GROUP BY ALL
