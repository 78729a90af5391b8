-- uses: gold_salary_by_role
SELECT (row_number() OVER (ORDER BY salario_mediano DESC, cargo))::INTEGER AS ordem, *
FROM gold_salary_by_role roles(cargo, salario_mediano, respondentes) WHERE cargo IS NOT NULL QUALIFY ordem <= 5
