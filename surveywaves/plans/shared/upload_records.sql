-- The records of every whole file, the header as record 0. Text is cut at quotes: every second piece is inside a field.
WITH pieces AS (
    SELECT upload_id, string_split(regexp_replace(csv_text, '^\x{FEFF}', ''), '"') AS pieces FROM csv_uploads
), marked AS (
    SELECT upload_id, array_to_string(list_transform(pieces, lambda piece, place: CASE
               WHEN place % 2 = 0 THEN piece
               ELSE regexp_replace(replace(piece, ',', chr(31)), '\r?\n', chr(30), 'g') END), '"') AS text
    FROM pieces WHERE len(pieces) % 2 = 1
), files AS (
    SELECT upload_id, list_filter(string_split(text, chr(30)), lambda record: record <> '') AS records FROM marked
)
SELECT upload_id, generate_subscripts(records, 1)::INTEGER - 1 AS record_no,
       list_transform(string_split(unnest(records), chr(31)),
                      lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                          ELSE field END) AS fields
FROM files
