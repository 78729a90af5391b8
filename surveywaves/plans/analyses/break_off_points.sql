-- uses: declared_columns, declared_records
SELECT ano_pesquisa, column_no, coluna_original, count(*) FILTER (len(cells) >= column_no) AS reached,
       count(*) FILTER (len(cells) = column_no) AS stopped, stopped / reached AS stop_rate
FROM declared_records JOIN declared_columns USING (ano_pesquisa)
WHERE age = 1 GROUP BY ano_pesquisa, column_no, coluna_original HAVING stopped > 0
