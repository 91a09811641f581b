"""Unoptimised DuckDB SQL reference implementations of the exact jobs.

These queries produce one row per window or n-gram, giving an independent check on the Spark plans.
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS w
    FROM items
    WHERE size > 0
),
onward AS (
    SELECT doc_id, i,
        list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM docs)
),
doc_windows AS (
    SELECT doc_id, range(i, i + size) AS places, ahead[1 : size] AS w
    FROM onward JOIN (SELECT DISTINCT size FROM items) ON size <= len(ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS quoted
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(places) AS place
        FROM doc_windows JOIN item_windows USING (w)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(quoted), 0) AS n_items,
    sha256(coalesce(array_to_string(quoted, ','), '')) AS items_sha256,
    quoted IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, text, {_WORDS} AS words FROM documents),
ngrams AS (
    SELECT doc_id,
        string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ngram
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM docs)
    QUALIFY i <= greatest(n - 5, 0)
    UNION
    SELECT doc_id, concat(' ', text) FROM docs WHERE words = []
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (ngram)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.partner
)
SELECT *
FROM (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

REPEATED_PASSAGES = """
WITH bytes AS (
    SELECT *,
        string_agg(byte, '')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
            AS window_digits
    FROM (
        SELECT doc_id, unnest(range(strlen(text))) AS place,
            unnest(regexp_extract_all(hex(encode(text)), '..')) AS byte
        FROM documents
    )
),
judged AS (
    SELECT *,
        len(window_digits) = 100 AND min(doc_id) OVER (PARTITION BY window_digits) < doc_id AS seen
    FROM bytes
),
covered AS (
    SELECT *, bool_or(seen) OVER (in_order ROWS 49 PRECEDING) AS removed,
        bool_or(seen) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND after_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''
    ))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
