WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), uses AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n_in_lang
    FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, n_in_lang, coalesce(n, 0) AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
           1 + 1000000000::HUGEINT * (n_in_lang + 2) // sum(n_in_lang + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS f
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, b.source AS item
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(f, 0) AS f
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
