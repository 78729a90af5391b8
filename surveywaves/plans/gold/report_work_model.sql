-- uses: gold_work_model
SELECT (row_number() OVER (ORDER BY ano_pesquisa, modelo_trabalho))::INTEGER AS ordem, * FROM gold_work_model
