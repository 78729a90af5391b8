-- uses: declared_columns, question_columns, raw_cells
WITH earlier AS (SELECT ano_pesquisa FROM wave_headers WHERE wave_no < (SELECT max(wave_no) FROM wave_headers)),
sources AS (
    SELECT pergunta_normalizada AS pergunta, ano_pesquisa, column_no FROM declared_columns WHERE status <> 'blank'
    UNION ALL
    SELECT pergunta, ano_pesquisa, column_no FROM question_columns
    WHERE pergunta IN (SELECT alias_name FROM column_aliases)
), counted AS (
    SELECT pergunta, ano_pesquisa, ano_pesquisa IN (FROM earlier) AS is_old, count(resposta) AS n
    FROM sources LEFT JOIN raw_cells USING (ano_pesquisa, column_no) GROUP BY pergunta, ano_pesquisa, column_no
)
SELECT pergunta, CASE count(*) FILTER (NOT is_old) WHEN 0 THEN 'dropped_missing' WHEN 1 THEN 'kept'
           ELSE 'dropped_ambiguous' END AS outcome,
       (sum(n) FILTER (is_old))::BIGINT AS answers_before,
       CASE WHEN outcome = 'kept' THEN sum(n)::BIGINT END AS answers_after
FROM counted GROUP BY pergunta
HAVING bool_or(is_old) AND count(*) FILTER (is_old) = (SELECT count(*) FROM earlier)
   AND count(DISTINCT ano_pesquisa) FILTER (is_old) = (SELECT count(*) FROM earlier)
