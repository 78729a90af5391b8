-- uses: archive_columns, lost_alias_audit
WITH scored AS (
    SELECT l.survey_id, l.pergunta_normalizada, wave_id, column_no, coluna_original,
           string_split(l.pergunta_normalizada, ' ') AS ours, string_split(c.pergunta_normalizada, ' ') AS theirs,
           len(list_intersect(ours, theirs)) / len(list_distinct(ours || theirs)) AS similarity
    FROM lost_alias_audit l JOIN archive_columns c ON c.survey_id = l.survey_id AND wave_no = missing_wave_no
    WHERE status = 'incomplete' AND waves_with_key = 1
)
SELECT survey_id, pergunta_normalizada,
       (row_number() OVER (PARTITION BY survey_id, pergunta_normalizada
                           ORDER BY similarity DESC, column_no))::INTEGER AS ordem,
       wave_id, column_no, coluna_original, similarity
FROM scored WHERE similarity > 0 QUALIFY ordem <= 3
