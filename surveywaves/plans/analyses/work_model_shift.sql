-- uses: gold_work_model, previous_waves
WITH shares AS (
    SELECT *, floor(1000 * n / sum(n) OVER (PARTITION BY ano_pesquisa) + 0.5) AS tenths FROM gold_work_model
)
SELECT now.ano_pesquisa, now.modelo_trabalho, now.n, now.tenths / 10 AS percentual,
       (now.tenths - before.tenths) / 10 AS change_points
FROM shares now JOIN previous_waves USING (ano_pesquisa)
LEFT JOIN shares before ON before.ano_pesquisa = previous AND before.modelo_trabalho = now.modelo_trabalho
