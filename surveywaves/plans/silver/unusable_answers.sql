-- uses: silver_answers
SELECT ano_pesquisa, pergunta, resposta, 'unknown_band' AS problem, count(*) AS n
FROM silver_answers ANTI JOIN salary_bands ON resposta = band_label
WHERE pergunta = 'faixa salarial' AND resposta IS NOT NULL GROUP BY ALL
UNION ALL
SELECT ano_pesquisa, pergunta, resposta, CASE WHEN number IS NULL THEN 'not_a_number' ELSE 'out_of_range' END, count(*)
FROM silver_answers
WHERE pergunta IN ('utilizo llm s para solucionar problemas de negocio',
                   'python', 'r', 'sql', 'scala', 'julia', 'rust', 'c c c', 'sql server')
  AND resposta IS NOT NULL AND coalesce(number, -1) NOT IN (0, 1)
GROUP BY ALL
