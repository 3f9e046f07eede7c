"""Brute-force DuckDB SQL reference queries for the corpus jobs that have exact results."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_LINKS_AND_REACHED = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS first_id, b.doc_id AS second_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, second_id FROM reached JOIN links ON other_id = first_id
)"""

NEAR_DUPLICATE_DOCUMENTS = f"""{_LINKS_AND_REACHED}
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)"""

NEAR_DUPLICATE_LINKS = f"""{_LINKS_AND_REACHED}
SELECT doc_id, (SELECT count(*) FROM links WHERE first_id = doc_id AND second_id != doc_id) AS n_links, component_id
FROM (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id)"""

_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_LEAKS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, words[place:place + size - 1] AS wanted FROM items, range(1, len(words) - size + 2) t(place)
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER onwards AS ten FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
stretches AS (SELECT *, ten[:size] AS wanted FROM ahead, (SELECT DISTINCT size FROM items WHERE size > 0)),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + size))))) AS n_hit, list(DISTINCT item) AS found
    FROM stretches JOIN windows USING (size, wanted) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(found), ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""
