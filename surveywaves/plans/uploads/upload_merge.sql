-- uses: silver_rows, upload_ingest_job
WITH winners AS (
    SELECT r.* FROM upload_ingest_job r JOIN csv_uploads USING (upload_id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.ano_pesquisa, id ORDER BY uploaded_at DESC, upload_id DESC,
        record_no DESC) = 1
)
SELECT response_id, ano_pesquisa, id,
       CASE WHEN upload_id IS NULL THEN s.nivel ELSE w.nivel END AS nivel,
       CASE WHEN upload_id IS NULL THEN s.faixa_salarial ELSE w.faixa_salarial END AS faixa_salarial,
       coalesce(w.answered, s.answered) AS answered, upload_id,
       CASE WHEN upload_id IS NULL THEN 'kept' WHEN response_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM (FROM silver_rows WHERE age = 1) s FULL JOIN winners w USING (ano_pesquisa, id)
