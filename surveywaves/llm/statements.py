"""Brute-force DuckDB reference queries for the corpus query results that can be expressed in SQL."""

_WORDS_CTE = r"""worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORDS_OUTSIDE_REPEATS_SQL = f"""
WITH {_WORDS_CTE}, placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE size = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, runs AS (
    SELECT doc_id, unnest(list_transform(range(1, greatest(len(words) - 4, 1) + 1),
                                         lambda place: array_to_string(words[place:place + 4], ' '))) AS run
    FROM worded WHERE len(words) > 0
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, {_ASCII_LOWER.format("run")} AS shingle FROM runs)
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id
"""

LICENSE_NAME_POSITIONS_SQL = rf"""
WITH worded AS (
    SELECT doc_id,
           regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead || ' ' AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), found AS (
    SELECT doc_id, place, tag FROM placed JOIN (VALUES
        ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
        ('cc by ', 'cc-by'), ('mit license ', 'mit')
    ) phrases(phrase, tag) ON starts_with(run, phrase)
)
SELECT doc_id, max(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT tag, ',' ORDER BY tag), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

TEXT_COUNTS_SQL = rf"""
WITH {_WORDS_CTE}, lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest(list_transform(range(1, len(words) - 3), lambda n: array_to_string(words[n:n + 4], ' '))) AS run
    FROM worded
), repeated AS (
    SELECT doc_id, count(DISTINCT word_no) AS covered FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS word_no
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN lines USING (doc_id) LEFT JOIN repeated USING (doc_id)
"""
