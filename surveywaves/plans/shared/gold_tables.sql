-- uses: gold_job, question_columns
-- Each Gold table's columns and row count; the count is null if the table is skipped.
SELECT tabela, columns,
       CASE WHEN needs IS NULL OR needs IN (SELECT pergunta FROM question_columns) THEN coalesce(n, 0) END AS linhas
FROM (VALUES
    ('genero_por_nivel', NULL, ['nivel', 'genero', 'n']),
    ('salario_por_nivel', NULL, ['ano_pesquisa', 'nivel', 'mediana', 'media', 'n']),
    ('adocao_ia', 'utilizo llm s para solucionar problemas de negocio',
        ['ano_pesquisa', 'usa_llm', 'respondentes_bloco', 'pct_adocao']),
    ('tecnologia', NULL, ['tecnologia', 'usa', 'respondentes_bloco', 'pct_adocao']),
    ('regiao_por_nivel', 'regiao onde mora', ['regiao onde mora', 'nivel', 'n']),
    ('cargo_salario', 'cargo atual', ['cargo atual', 'mediana', 'n']),
    ('ensino_salario', 'nivel de ensino', ['nivel de ensino', 'mediana', 'n']),
    ('modelo_trabalho', 'modelo_trabalho', ['ano_pesquisa', 'modelo_trabalho', 'n'])
) marts(tabela, needs, columns)
LEFT JOIN (SELECT tabela, count(*) AS n FROM gold_job GROUP BY ALL) USING (tabela)
