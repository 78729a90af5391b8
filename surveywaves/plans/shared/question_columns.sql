-- uses: declared_columns
-- The column that feeds each Silver question in each wave; null where an alias has none.
SELECT ano_pesquisa, pergunta_normalizada AS pergunta, column_no, coluna_original FROM declared_columns
WHERE status = 'safe'
UNION ALL
SELECT ano_pesquisa, alias_name, min(column_no), min(coluna_original)
FROM (SELECT ano_pesquisa, unnest((SELECT list(DISTINCT alias_name) FROM column_aliases)) AS alias_name
    FROM wave_headers)
LEFT JOIN column_aliases USING (ano_pesquisa, alias_name)
LEFT JOIN declared_columns USING (ano_pesquisa, coluna_original)
GROUP BY ALL
