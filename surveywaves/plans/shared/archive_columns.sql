-- uses: classified_columns
SELECT * FROM classified_columns WHERE survey_id IS NOT NULL
