-- uses: gold_salary_by_education
SELECT (row_number() OVER (ORDER BY mediana DESC, nivel_de_ensino))::INTEGER AS ordem, * FROM gold_salary_by_education
