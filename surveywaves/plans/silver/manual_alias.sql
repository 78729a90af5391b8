-- uses: silver_answers
SELECT response_id, ano_pesquisa, pergunta AS alias_name, resposta
FROM silver_answers WHERE pergunta IN (SELECT a.alias_name FROM column_aliases a)
