-- uses: silver_rows
SELECT response_id, ano_pesquisa, faixa_salarial, salario AS salario_estimado FROM silver_rows
