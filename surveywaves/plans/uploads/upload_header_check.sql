-- uses: upload_records
WITH files AS (
    SELECT upload_id, max(record_no) AS records, first(fields ORDER BY record_no) AS header FROM upload_records
    GROUP BY ALL
), judged AS (
    SELECT upload_id, records, header, list_transform(headers, lambda name: coalesce(name, '')) AS declared,
           CASE WHEN headers IS NULL THEN 'unknown_wave'
                WHEN csv_text IS NULL OR regexp_full_match(csv_text, '\x{FEFF}?(\r?\n)*') THEN 'empty'
                WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'cut_off'
                WHEN header = declared THEN 'ok'
                WHEN list_sort(header) = list_sort(declared) THEN 'reordered'
                ELSE 'mismatch' END AS status,
           status IN ('ok', 'reordered', 'mismatch') AS readable
    FROM csv_uploads LEFT JOIN wave_headers USING (ano_pesquisa) LEFT JOIN files USING (upload_id)
)
SELECT upload_id, status,
       CASE WHEN readable THEN list_unique(declared || header) - list_unique(header) END::INTEGER AS missing_headers,
       CASE WHEN readable THEN list_unique(declared || header)
           - list_unique(declared) END::INTEGER AS unexpected_headers,
       CASE WHEN readable THEN records END AS record_count
FROM judged
