-- uses: silver_rows
SELECT (row_number() OVER (ORDER BY count(*) DESC, regiao))::INTEGER AS ordem, regiao, count(*) AS total
FROM silver_rows WHERE regiao IS NOT NULL GROUP BY regiao
