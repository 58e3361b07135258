"""DuckDB reference queries that give tests the expected output of the exact corpus reports."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM lines)
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(cleaned.text, documents.text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, size, start,
        array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM texts JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 10))
), hits AS (
    SELECT found.doc_id, wanted.item_id::VARCHAR AS item,
        unnest(range(found.start, found.start + found.size)) AS word
    FROM runs AS found JOIN runs AS wanted USING (phrase)
    WHERE found.doc_id IS NOT NULL AND wanted.doc_id IS NULL
), tallies AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN tallies USING (doc_id) WHERE doc_id IS NOT NULL
"""
