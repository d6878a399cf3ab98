"""Reference SQL for the corpus queries expressible in DuckDB.

The other queries are tested against brute-force implementations or holdout labels.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents)
), starts AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM starts
), windows AS (
    SELECT DISTINCT id AS item_id, len(ten) AS length, array_to_string(ten, ' ') AS phrase
    FROM ahead WHERE is_item AND (start = 0 OR start + 10 <= n_words)
), probes AS (
    SELECT id AS doc_id, start, array_to_string(ten[1:length], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT length FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS position FROM probes JOIN windows USING (phrase)
), found AS (
    SELECT doc_id AS id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""
