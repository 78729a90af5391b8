-- uses: upload_records
SELECT upload_id, record_no, count(*)::INTEGER AS field_count, (count(*) FILTER (field <> ''))::INTEGER AS filled,
       sum(length(field))::BIGINT AS chars, nullif(first(field ORDER BY length(field) DESC, place), '') AS longest
FROM (SELECT upload_id, record_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM upload_records)
WHERE record_no > 0 GROUP BY ALL
