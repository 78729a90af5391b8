-- The non-empty cells of all records.
SELECT * FROM (
    SELECT ano_pesquisa, generate_subscripts(cells, 1) - 1 AS column_no, unnest(cells) AS resposta FROM responses
) WHERE resposta <> ''
