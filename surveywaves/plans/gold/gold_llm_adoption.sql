-- uses: silver_answers
SELECT ano_pesquisa, sum(number) AS usa_llm, count(resposta) AS respondentes_bloco,
       round((usa_llm / respondentes_bloco * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS pct_adocao
FROM silver_answers WHERE pergunta = 'utilizo llm s para solucionar problemas de negocio' GROUP BY ano_pesquisa
