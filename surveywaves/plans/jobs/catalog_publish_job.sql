-- uses: gold_tables
SELECT tabela, column_no, coluna,
       CASE WHEN coluna = 'mediana' THEN 'int'
            WHEN coluna IN ('n', 'respondentes_bloco') THEN 'bigint'
            WHEN coluna IN ('media', 'usa', 'usa_llm', 'pct_adocao') THEN 'double'
            ELSE 'string' END AS tipo,
       linhas
FROM (SELECT tabela, linhas, generate_subscripts(columns, 1)::INTEGER AS column_no, unnest(columns) AS coluna
    FROM gold_tables)
WHERE linhas IS NOT NULL
