-- uses: upload_header_check
SELECT ano_pesquisa, status, count(*) AS file_count,
       sum(CASE WHEN status IN ('ok', 'reordered') THEN record_count ELSE 0 END)::BIGINT AS records_loaded,
       max(uploaded_at) AS last_uploaded_at
FROM csv_uploads JOIN upload_header_check USING (upload_id) GROUP BY ALL
