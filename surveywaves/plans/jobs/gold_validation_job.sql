-- uses: gold_job, gold_tables, silver_answers, silver_rows
WITH per_wave(tabela, needed) AS (
    VALUES ('salario_por_nivel', 'faixa salarial'), ('modelo_trabalho', 'modelo_trabalho'),
           ('adocao_ia', 'utilizo llm s para solucionar problemas de negocio')
), parts AS (
    SELECT tabela, ano_pesquisa AS parte, ano_pesquisa AS wave, needed FROM per_wave, wave_headers
    UNION ALL SELECT tabela, chave_1, NULL, chave_1 FROM gold_job WHERE tabela = 'tecnologia'
    UNION ALL
    SELECT unnest(['genero_por_nivel', 'regiao_por_nivel', 'cargo_salario', 'ensino_salario']), NULL, NULL, NULL
), waves AS (
    SELECT ano_pesquisa, count(*) AS records, count(faixa_salarial) - count(salario) AS unknown
    FROM silver_rows GROUP BY ALL
), gaps AS (
    SELECT ano_pesquisa, pergunta, count(*) - count(resposta) AS missing FROM silver_answers GROUP BY ALL
), sheet AS (
    SELECT tabela, parte,
           (SELECT coalesce(sum(records), 0)::BIGINT FROM waves WHERE coalesce(ano_pesquisa = wave, true)) AS linhas,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM gold_job g
            WHERE g.tabela = parts.tabela AND coalesce(chave_1 = parte, true)) AS counted,
           (SELECT coalesce(sum(missing), 0)::BIGINT FROM gaps
            WHERE pergunta = needed AND coalesce(ano_pesquisa = wave, true)) AS no_answer,
           (SELECT coalesce(sum(unknown), 0)::BIGINT FROM waves
            WHERE tabela = 'salario_por_nivel' AND ano_pesquisa = wave) AS unknown_band,
           (tabela = 'cargo_salario')::BIGINT * (SELECT count(*) FROM (
               SELECT cargo FROM silver_rows QUALIFY count(*) OVER (PARTITION BY cargo) < 30)) AS small_group
    FROM parts WHERE tabela IN (SELECT t.tabela FROM gold_tables t WHERE t.linhas IS NOT NULL)
)
SELECT *, counted + no_answer + unknown_band + small_group = linhas AS balanced FROM sheet
