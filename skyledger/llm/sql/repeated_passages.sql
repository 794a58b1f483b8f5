WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER w = 35 THEN string_agg(word, ' ') OVER w END AS passage
    FROM words
    WINDOW w AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT row_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), kept AS (
    SELECT * FROM counted
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING)
), remainders AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM kept GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remainder, '')) AS kept_sha256
FROM texts LEFT JOIN remainders USING (row_id)
