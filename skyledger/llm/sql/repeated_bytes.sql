WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id,
           coalesce(doc_id, 9223372036854775807) AS seniority,
           hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), bytes AS MATERIALIZED (
    SELECT document, seniority, unnest(range(n_bytes)) AS place,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS content
    FROM bytes
), judged AS (
    SELECT document, place, byte,
           strlen(content) = 100 AND min(seniority) OVER (PARTITION BY content) < seniority
               AS repeated
    FROM windows
), covered AS (
    SELECT document, place, byte, bool_or(repeated) OVER (
        PARTITION BY document ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY document ORDER BY place)
        AS opens_span
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN spans USING (document)
GROUP BY document, doc_id, n_bytes
