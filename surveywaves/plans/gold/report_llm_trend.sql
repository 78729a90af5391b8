-- uses: gold_llm_adoption
SELECT (row_number() OVER (ORDER BY ano_pesquisa))::INTEGER AS ordem, * FROM gold_llm_adoption
