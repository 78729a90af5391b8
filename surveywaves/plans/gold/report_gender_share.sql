-- uses: gold_gender_by_level
SELECT (row_number() OVER (
           ORDER BY list_position(['Júnior', 'Pleno', 'Sênior', 'Especialista/Staff+'], nivel), genero,
           nivel))::INTEGER AS ordem,
       *, floor(1000 * n / sum(n) OVER (PARTITION BY nivel) + 0.5) / 10 AS percentual
FROM gold_gender_by_level WHERE nivel IS NOT NULL
