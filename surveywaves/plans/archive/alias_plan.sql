-- uses: alias_families, archive_columns
SELECT survey_id, 'alias_' || replace(family_key, ' ', '_') AS alias_name, family_key,
       wave_id, wave_no, column_no, coluna_original
FROM alias_families JOIN archive_columns USING (survey_id, pergunta_normalizada) WHERE mergeable
