-- uses: question_columns, silver_rows
SELECT regiao AS regiao_onde_mora, nivel, count(*) AS n
FROM silver_rows WHERE 'regiao onde mora' IN (SELECT pergunta FROM question_columns) GROUP BY ALL
