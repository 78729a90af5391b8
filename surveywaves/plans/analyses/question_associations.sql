-- uses: silver_answers
WITH closed AS (
    SELECT response_id, pergunta, coalesce('#' || (number + 0), '=' || resposta) AS value
    FROM silver_answers WHERE age = 1 AND resposta IS NOT NULL
    QUALIFY count(DISTINCT value) OVER (PARTITION BY pergunta) <= 100
), cells AS MATERIALIZED (
    SELECT a.pergunta AS pergunta_a, b.pergunta AS pergunta_b, a.value AS x, b.value AS y, count(*) AS observed
    FROM closed a JOIN closed b ON a.response_id = b.response_id AND a.pergunta < b.pergunta GROUP BY ALL
), grid AS (
    SELECT *, x_total * y_total / sum(observed) OVER (PARTITION BY pergunta_a, pergunta_b) AS expected
    FROM (SELECT pergunta_a, pergunta_b, x, sum(observed) AS x_total FROM cells GROUP BY ALL)
    JOIN (SELECT pergunta_a, pergunta_b, y, sum(observed) AS y_total FROM cells GROUP BY ALL)
        USING (pergunta_a, pergunta_b)
    LEFT JOIN cells USING (pergunta_a, pergunta_b, x, y)
), pairs AS (
    SELECT pergunta_a, pergunta_b, sum(observed)::BIGINT AS n,
           count(DISTINCT x)::INTEGER AS labels_a, count(DISTINCT y)::INTEGER AS labels_b,
           sqrt(sum((coalesce(observed, 0) - expected) ** 2 / expected)
                / n / nullif(least(labels_a, labels_b) - 1, 0)) AS v
    FROM grid GROUP BY pergunta_a, pergunta_b
)
SELECT * EXCLUDE (v), CASE WHEN v < 1e-6 THEN 0 ELSE v END AS cramers_v FROM pairs WHERE n >= 30
