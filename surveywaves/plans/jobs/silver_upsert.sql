-- uses: silver_rows
SELECT response_id, ano_pesquisa, received_at, nivel, faixa_salarial, modelo_trabalho, answered FROM silver_rows
WHERE age = 1
