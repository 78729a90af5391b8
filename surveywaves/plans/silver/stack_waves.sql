-- uses: silver_answers
SELECT response_id, ano_pesquisa, pergunta, resposta FROM silver_answers WHERE resposta IS NOT NULL
