-- The records of the declared waves. Copies are identical, so it does not matter which gets which number.
SELECT r.*, wave_no, len(headers) AS width,
       row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) AS age
FROM responses r JOIN wave_headers USING (ano_pesquisa)
