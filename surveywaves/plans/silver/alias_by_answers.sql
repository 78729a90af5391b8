-- uses: declared_columns, incomplete_question_counts, previous_waves
WITH numbered AS (
    SELECT *, AS_NUMBER(resposta) AS number FROM incomplete_question_counts
), kinds AS (
    SELECT pergunta, ano_pesquisa, 2 * sum(CASE WHEN number IN (0, 1) THEN n ELSE 0 END) > sum(n) AS is_flag
    FROM numbered GROUP BY pergunta, ano_pesquisa
), shares AS (
    SELECT pergunta, ano_pesquisa, is_flag,
           list_transform(range(length(pergunta)), lambda i: substr(' ' || pergunta || ' ', i + 1, 3)) AS grams,
           coalesce('#' || (number + 0), '=' || resposta) AS value, sum(fraction) AS share
    FROM numbered JOIN kinds USING (pergunta, ano_pesquisa) GROUP BY ALL
), asked AS (
    SELECT ano_pesquisa AS wave, pergunta_normalizada AS key FROM declared_columns
), scored AS (
    SELECT new.ano_pesquisa, old.pergunta AS dropped_key, new.pergunta AS added_key, count(*) AS shared_answers,
           round(sum(least(old.share, new.share)), 6) AS overlap
    FROM shares new JOIN previous_waves USING (ano_pesquisa)
    JOIN shares old ON old.ano_pesquisa = previous AND old.value = new.value AND old.is_flag = new.is_flag
    WHERE NOT EXISTS (FROM asked WHERE wave = new.ano_pesquisa AND key = old.pergunta)
      AND NOT EXISTS (FROM asked WHERE wave = old.ano_pesquisa AND key = new.pergunta)
      AND (NOT new.is_flag OR 2 * len(list_intersect(old.grams, new.grams)) >= list_unique(old.grams || new.grams))
    GROUP BY ALL HAVING overlap >= 0.5
)
SELECT * FROM scored
QUALIFY row_number() OVER (PARTITION BY ano_pesquisa, dropped_key ORDER BY overlap DESC, added_key) = 1
    AND row_number() OVER (PARTITION BY ano_pesquisa, added_key ORDER BY overlap DESC, dropped_key) = 1
