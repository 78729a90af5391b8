-- uses: archive_columns
WITH RECURSIVE decided AS (
    SELECT a.survey_id, a.pergunta_normalizada AS one, b.pergunta_normalizada AS other, same_question
    FROM alias_reviews
    JOIN archive_columns a ON a.wave_id = wave_id_a AND a.column_no = column_no_a
    JOIN archive_columns b ON b.wave_id = wave_id_b AND b.column_no = column_no_b AND b.survey_id = a.survey_id
    WHERE same_question IS NOT NULL AND a.status <> 'blank' AND b.status <> 'blank'
    QUALIFY row_number() OVER (PARTITION BY list_sort([[wave_id_a, column_no_a], [wave_id_b, column_no_b]])
                               ORDER BY filed_at DESC, review_id DESC) = 1
), links AS (
    SELECT survey_id, unnest([one, other]) AS source, unnest([other, one]) AS target
    FROM decided WHERE same_question AND one <> other
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.survey_id, r.source, l.target
    FROM reached r JOIN links l ON l.survey_id = r.survey_id AND l.source = r.target
), members AS (
    SELECT survey_id, source AS pergunta_normalizada, min(target) AS family_key, count(*)::INTEGER AS family_size
    FROM reached GROUP BY ALL
), coverage AS (
    SELECT survey_id, family_key, count(DISTINCT wave_id)::INTEGER AS waves_covered,
           waves_covered = max(wave_count) AND count(*) = max(wave_count) AS mergeable
    FROM members JOIN archive_columns USING (survey_id, pergunta_normalizada) GROUP BY survey_id, family_key
)
SELECT * FROM members JOIN coverage USING (survey_id, family_key)
