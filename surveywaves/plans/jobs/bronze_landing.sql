-- uses: declared_columns, raw_cells
SELECT ano_pesquisa, 'c' || column_no AS coluna_bronze, coluna_original, coalesce(records, 0) AS linhas,
       count(resposta) AS answers, coalesce(sum(length(resposta)), 0)::BIGINT AS chars
FROM declared_columns
LEFT JOIN (SELECT ano_pesquisa, count(*) AS records FROM responses GROUP BY ALL) USING (ano_pesquisa)
LEFT JOIN raw_cells USING (ano_pesquisa, column_no)
GROUP BY ALL
