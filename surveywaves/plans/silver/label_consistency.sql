-- uses: stack_waves
SELECT pergunta, resposta, count(*) AS n,
       string_agg(DISTINCT ano_pesquisa, ',' ORDER BY ano_pesquisa) AS anos_presentes,
       count(DISTINCT ano_pesquisa) = (SELECT count(*) FROM wave_headers) AS in_all_waves
FROM stack_waves WHERE pergunta NOT IN ('id', 'comentario livre') GROUP BY pergunta, resposta
