-- uses: archive_columns
SELECT texto, pergunta_normalizada, count(*) AS column_count,
       count(*) OVER (PARTITION BY pergunta_normalizada) AS spellings
FROM archive_columns GROUP BY texto, pergunta_normalizada
