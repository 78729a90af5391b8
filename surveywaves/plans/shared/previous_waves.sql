-- Each declared wave with the label of the one before it.
SELECT ano_pesquisa, lag(ano_pesquisa) OVER (ORDER BY wave_no) AS previous FROM wave_headers
