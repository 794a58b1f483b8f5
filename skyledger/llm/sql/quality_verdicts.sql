WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS t(step) GROUP BY 1
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len([word FOR word IN words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) AS lettered,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 20 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 60 * len(lines))::BIGINT
        + 16 * (100 * lettered < 50 * n_words)::BIGINT
        + 32 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::BIGINT AS violations
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    violations & 3 != 0 AS base_failed, violations = 0 AS kept, violations, 2 AS policy_version
FROM ledger
