-- uses: label_variants, question_columns, silver_answers
WITH originals AS (
    SELECT min(response_id) AS response_id, 1 AS age FROM (
        SELECT response_id, ano_pesquisa, list(resposta ORDER BY pergunta) AS form
        FROM silver_answers WHERE age = 1 AND pergunta NOT IN ('id', 'duracao em segundos') GROUP BY ALL
    ) GROUP BY ano_pesquisa, form
), answers AS (
    SELECT false AS cleaned, * FROM silver_answers
    UNION ALL
    SELECT true, response_id, age, ano_pesquisa, pergunta, coalesce(standard, resposta), number
    FROM silver_answers SEMI JOIN originals USING (response_id, age) LEFT JOIN label_variants USING (pergunta, resposta)
), people AS (
    SELECT cleaned, response_id, age, max(resposta) FILTER (pergunta = 'nivel') AS nivel, max(band_value) AS salario
    FROM answers LEFT JOIN salary_bands ON band_label = CASE WHEN pergunta = 'faixa salarial' THEN resposta END
    GROUP BY ALL
), facts AS MATERIALIZED (
    SELECT * FROM answers JOIN (VALUES
        ('genero', 'genero_por_nivel'), ('regiao onde mora', 'regiao_por_nivel'), ('nivel', 'salario_por_nivel'),
        ('cargo atual', 'cargo_salario'), ('nivel de ensino', 'ensino_salario'), ('modelo_trabalho', 'modelo_trabalho'),
        ('utilizo llm s para solucionar problemas de negocio', 'adocao_ia')
    ) marts(pergunta, tabela) USING (pergunta) JOIN people USING (cleaned, response_id, age)
), rates AS (
    SELECT cleaned, tabela, ano_pesquisa AS chave_1, count(resposta) AS n, sum(number) AS usa
    FROM facts WHERE tabela = 'adocao_ia' GROUP BY ALL
    UNION ALL
    SELECT cleaned, 'tecnologia', pergunta, count(resposta), sum(number)
    FROM (SELECT DISTINCT pergunta, unnest([false, true]) AS cleaned FROM question_columns)
    LEFT JOIN answers USING (pergunta, cleaned)
    WHERE pergunta IN ('python', 'r', 'sql', 'scala', 'julia', 'rust', 'c c c', 'sql server') GROUP BY ALL
), gold AS (
    SELECT cleaned, tabela, resposta AS chave_1, nivel AS chave_2, ['n'] AS names, [count(*)::DOUBLE] AS amounts
    FROM facts WHERE tabela = 'regiao_por_nivel' GROUP BY ALL
    UNION ALL SELECT cleaned, tabela, nivel, resposta, ['n'], [count(*)]
    FROM facts WHERE tabela = 'genero_por_nivel' GROUP BY ALL
    UNION ALL SELECT cleaned, tabela, ano_pesquisa, resposta, ['n'], [count(*)]
    FROM facts WHERE tabela = 'modelo_trabalho' AND resposta IS NOT NULL GROUP BY ALL
    UNION ALL SELECT cleaned, tabela, ano_pesquisa, nivel, ['n', 'mediana', 'media'],
                     [count(salario), quantile_disc(salario, 0.5), avg(salario)]
    FROM facts WHERE tabela = 'salario_por_nivel' GROUP BY ALL
    UNION ALL SELECT cleaned, tabela, resposta, NULL, ['n', 'mediana'], [count(*), quantile_disc(salario, 0.5)]
    FROM facts WHERE tabela IN ('cargo_salario', 'ensino_salario') GROUP BY cleaned, tabela, resposta
    HAVING tabela = 'ensino_salario' OR count(*) >= 30
    UNION ALL SELECT cleaned, tabela, chave_1, NULL, ['n', 'usa', 'pct_adocao'],
                     [n, usa, round((usa / n * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE]
    FROM rates
)
SELECT tabela, chave_1, chave_2, medida,
       CASE WHEN bool_and(cleaned) THEN 'only_cleaned' WHEN bool_or(cleaned) THEN 'both' ELSE 'only_original' END
           AS presence,
       max(amount) FILTER (NOT cleaned) AS original_value, max(amount) FILTER (cleaned) AS cleaned_value,
       cleaned_value - original_value AS difference
FROM (SELECT *, unnest(names) AS medida, unnest(amounts) AS amount FROM gold) GROUP BY tabela, chave_1, chave_2, medida
