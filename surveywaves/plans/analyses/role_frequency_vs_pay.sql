-- uses: gold_salary_by_role
SELECT cargo_atual AS cargo, n, mediana, (dense_rank() OVER (ORDER BY n DESC))::INTEGER AS frequency_rank,
       CASE WHEN mediana IS NOT NULL THEN dense_rank() OVER (ORDER BY mediana DESC) END::INTEGER AS pay_rank
FROM gold_salary_by_role WHERE cargo_atual IS NOT NULL
