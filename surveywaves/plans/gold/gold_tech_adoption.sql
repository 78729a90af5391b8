-- uses: question_columns, silver_answers
SELECT pergunta AS tecnologia, sum(number) AS usa, count(resposta) AS respondentes_bloco,
       round((usa / respondentes_bloco * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS pct_adocao
FROM (SELECT DISTINCT pergunta FROM question_columns) LEFT JOIN silver_answers USING (pergunta)
WHERE pergunta IN ('python', 'r', 'sql', 'scala', 'julia', 'rust', 'c c c', 'sql server') GROUP BY pergunta
