"""Reference SQL (DuckDB dialect) for the divergence of sources."""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
places AS (SELECT DISTINCT lang, source FROM docs),
grid AS (
  SELECT p.lang, p.source, k.term, coalesce(c.n, 0) AS n
  FROM places p JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
),
shares AS (
  SELECT lang, source, term, n,
    1 + (1000000000::HUGEINT * (n + 5)::HUGEINT)
        // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source))::HUGEINT AS p,
    1 + (1000000000::HUGEINT * (sum(n) OVER (PARTITION BY lang, term) + 5)::HUGEINT)
        // (sum(n) OVER (PARTITION BY lang)
            + 5 * (SELECT count(*) FROM kept k WHERE k.lang = grid.lang))::HUGEINT AS q
  FROM grid
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
    coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM places a JOIN places b ON a.lang = b.lang AND a.source <> b.source
),
found AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
