-- The eight reports as Spark SQL views over the registered Gold tables. To run this file without the library:
--   spark-sql --define gold=<namespace> -f report_views.sql

CREATE OR REPLACE VIEW ${gold}.report_llm_trend AS
SELECT row_number() OVER (ORDER BY ano_pesquisa NULLS LAST) AS ordem,
       ano_pesquisa, usa_llm, respondentes_bloco, pct_adocao
FROM ${gold}.adocao_ia;

CREATE OR REPLACE VIEW ${gold}.report_gender_share AS
SELECT row_number() OVER (
           ORDER BY nullif(array_position(array('Júnior', 'Pleno', 'Sênior', 'Especialista/Staff+'), nivel), 0)
                    NULLS LAST, genero NULLS LAST, nivel) AS ordem,
       nivel, genero, n, double(round(100.0 * n / sum(n) OVER (PARTITION BY nivel), 1)) AS percentual
FROM ${gold}.genero_por_nivel
WHERE nivel IS NOT NULL;

CREATE OR REPLACE VIEW ${gold}.report_top_roles AS
SELECT row_number() OVER (ORDER BY salario_mediano DESC NULLS LAST, cargo) AS ordem, *
FROM (
    SELECT `cargo atual` AS cargo, mediana AS salario_mediano, n AS respondentes
    FROM ${gold}.cargo_salario
    WHERE `cargo atual` IS NOT NULL
    ORDER BY salario_mediano DESC NULLS LAST, cargo
    LIMIT 5
);

CREATE OR REPLACE VIEW ${gold}.report_salary_trend AS
SELECT row_number() OVER (
           ORDER BY array_position(array('Júnior', 'Pleno', 'Sênior'), nivel), ano_pesquisa NULLS LAST) AS ordem,
       ano_pesquisa, nivel, mediana AS salario_mediano, n AS respondentes
FROM ${gold}.salario_por_nivel
WHERE nivel IN ('Júnior', 'Pleno', 'Sênior');

CREATE OR REPLACE VIEW ${gold}.report_education_pay AS
SELECT row_number() OVER (ORDER BY mediana DESC NULLS LAST, `nivel de ensino` NULLS LAST) AS ordem,
       `nivel de ensino` AS nivel_de_ensino, mediana, n
FROM ${gold}.ensino_salario;

CREATE OR REPLACE VIEW ${gold}.report_region_totals AS
SELECT row_number() OVER (ORDER BY sum(n) DESC, `regiao onde mora`) AS ordem,
       `regiao onde mora` AS regiao, sum(n) AS total
FROM ${gold}.regiao_por_nivel
WHERE `regiao onde mora` IS NOT NULL
GROUP BY `regiao onde mora`;

CREATE OR REPLACE VIEW ${gold}.report_work_model AS
SELECT row_number() OVER (ORDER BY ano_pesquisa NULLS LAST, modelo_trabalho) AS ordem, ano_pesquisa, modelo_trabalho, n
FROM ${gold}.modelo_trabalho;

CREATE OR REPLACE VIEW ${gold}.report_tech_ranking AS
SELECT row_number() OVER (ORDER BY pct_adocao DESC NULLS LAST, tecnologia) AS ordem,
       tecnologia, usa, respondentes_bloco, pct_adocao
FROM ${gold}.tecnologia;
