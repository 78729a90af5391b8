-- uses: gold_salary_by_level
SELECT * FROM gold_salary_by_level
