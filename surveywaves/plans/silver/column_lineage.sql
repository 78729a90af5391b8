-- uses: declared_columns, question_columns, raw_cells
SELECT ano_pesquisa, column_no, pergunta_normalizada, status,
       CASE WHEN status = 'safe' THEN pergunta_normalizada ELSE reader END AS silver_column,
       coalesce(n, 0) AS answers, CASE WHEN silver_column IS NULL THEN answers ELSE 0 END AS answers_lost
FROM declared_columns
LEFT JOIN (SELECT ano_pesquisa, column_no, min(pergunta) AS reader FROM question_columns GROUP BY ALL)
    USING (ano_pesquisa, column_no)
LEFT JOIN (SELECT ano_pesquisa, column_no, count(*) AS n FROM raw_cells GROUP BY ALL) USING (ano_pesquisa, column_no)
