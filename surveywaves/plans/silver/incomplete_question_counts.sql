-- uses: declared_columns, raw_cells
SELECT pergunta_normalizada AS pergunta, ano_pesquisa, resposta, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY pergunta_normalizada, ano_pesquisa) AS fraction
FROM raw_cells JOIN declared_columns USING (ano_pesquisa, column_no)
WHERE status = 'incomplete' AND in_wave = 1 GROUP BY pergunta_normalizada, ano_pesquisa, resposta
