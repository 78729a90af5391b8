-- Every header with its code, text and key. The declared waves are the survey with the null id.
WITH waves AS (
    SELECT survey_id, wave_id, wave_no, header_style, headers FROM archive_waves
    UNION ALL
    SELECT NULL, wave_no, wave_no, header_style, headers FROM wave_headers
), headers AS (
    SELECT * EXCLUDE (headers), unnest(headers) AS header, generate_subscripts(headers, 1)::INTEGER - 1 AS column_no
    FROM waves
), matched AS (
    SELECT *, coalesce(header, '') AS coluna_original,
           regexp_extract(coluna_original, '(?s)^(\()''([^'']*)'',[\s\v\x{85}\pZ]*''(.*)''\)$',
               ['bracket', 'code', 'text']) AS parts,
           CASE WHEN header_style = 'tuple' THEN parts['bracket'] = '(' ELSE contains(coluna_original, '_') END AS fits
    FROM headers
), parsed AS (
    SELECT survey_id, wave_id, wave_no, column_no, coluna_original, fits,
           CASE WHEN NOT fits THEN coluna_original
                WHEN header_style = 'tuple'
                    THEN regexp_replace(parts.code, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
                ELSE split_part(coluna_original, '_', 1) END AS codigo,
           CASE WHEN NOT fits THEN coluna_original
                WHEN header_style = 'tuple'
                    THEN regexp_replace(parts.text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
                ELSE substr(coluna_original, strpos(coluna_original, '_') + 1) END AS texto
    FROM matched
)
SELECT *, TEXT_KEY(texto) AS pergunta_normalizada FROM parsed
