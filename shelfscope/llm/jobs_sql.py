"""DuckDB reference queries for the parts of the corpus jobs' output that SQL can express."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION SELECT false, doc_id, text FROM documents),
words AS (SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w FROM texts),
shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(w[i:i + 4], ' ') for i in range(1, len(w) - 3)]) AS shingle
    FROM words),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item)
SELECT doc.id AS doc_id, items.id AS item_id, size AS item_shingles,
       count(*) AS shared_shingles, count(*) / size AS containment
FROM shingles AS doc JOIN items USING (shingle)
WHERE NOT doc.is_item
GROUP BY doc.id, items.id, size
HAVING containment >= 0.8
"""

BASE_QUALITY_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS w,
           [l for l in string_split(whole, chr(10)) if regexp_matches(l, '[^\x20\x09-\x0D]')] AS ls
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
           unnest([w[i:i + 2] for i in range(1, len(w) - 1)]) AS run
    FROM parts),
repeated AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(ls) - len(list_distinct(ls)) AS n_dup_lines,
       coalesce(words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""
