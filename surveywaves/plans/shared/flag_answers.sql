-- uses: silver_answers
-- The non-null answers to the questions that are mostly answered 0 or 1.
SELECT * FROM silver_answers WHERE resposta IS NOT NULL
QUALIFY 2 * count(*) FILTER (number IN (0, 1)) OVER (PARTITION BY pergunta) > count(*) OVER (PARTITION BY pergunta)
