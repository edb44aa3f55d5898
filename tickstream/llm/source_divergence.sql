WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (
    SELECT lang, term, count(*) AS total FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
),
langs AS (
    SELECT lang, 2 * count(*) AS smooth, sum(total) + 2 * count(*) AS lang_base FROM kept GROUP BY lang
),
groups AS (SELECT DISTINCT lang, source FROM docs),
uses AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY lang, source, term),
counts AS (
    SELECT g.lang, g.source, k.term, k.total, coalesce(u.n, 0) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN uses u ON (u.lang, u.source, u.term) = (g.lang, g.source, k.term)
),
bases AS (
    SELECT lang, source, sum(n) + any_value(smooth) AS base, any_value(lang_base) AS lang_base
    FROM counts JOIN langs USING (lang) GROUP BY lang, source
),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 2) // base AS p, 1 + 1000000000::HUGEINT * (total + 2) // lang_base AS q
    FROM counts JOIN bases USING (lang, source)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY a.lang, a.source, b.source
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON (p.lang, p.source, p.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
