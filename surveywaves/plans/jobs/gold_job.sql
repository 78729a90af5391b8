-- uses: gold_gender_by_level, gold_salary_by_level, gold_llm_adoption, gold_tech_adoption
-- uses: gold_region_by_level, gold_salary_by_role, gold_salary_by_education, gold_work_model
SELECT 'genero_por_nivel' AS tabela, nivel AS chave_1, genero AS chave_2, n,
       NULL AS mediana, NULL AS media, NULL AS usa, NULL AS pct_adocao FROM gold_gender_by_level
UNION ALL SELECT 'salario_por_nivel', ano_pesquisa, nivel, n, mediana, media, NULL, NULL FROM gold_salary_by_level
UNION ALL SELECT 'adocao_ia', ano_pesquisa, NULL, respondentes_bloco, NULL, NULL, usa_llm, pct_adocao
FROM gold_llm_adoption
UNION ALL SELECT 'tecnologia', tecnologia, NULL, respondentes_bloco, NULL, NULL, usa, pct_adocao FROM gold_tech_adoption
UNION ALL SELECT 'regiao_por_nivel', regiao_onde_mora, nivel, n, NULL, NULL, NULL, NULL FROM gold_region_by_level
UNION ALL SELECT 'cargo_salario', cargo_atual, NULL, n, mediana, NULL, NULL, NULL FROM gold_salary_by_role
UNION ALL SELECT 'ensino_salario', nivel_de_ensino, NULL, n, mediana, NULL, NULL, NULL FROM gold_salary_by_education
UNION ALL SELECT 'modelo_trabalho', ano_pesquisa, modelo_trabalho, n, NULL, NULL, NULL, NULL FROM gold_work_model
