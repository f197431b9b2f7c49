"""Brute-force DuckDB reference implementations of some of the queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   for i in range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   for i in range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM runs JOIN windows USING (width, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(lower(whole), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
bags AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS total
    FROM (SELECT doc_id, unnest(if(len(words) = 0, [whole], [array_to_string(words[i : i + 4], ' ')
                     for i in range(1, greatest(len(words) - 3, 2))])) AS shingle
          FROM texts)
    GROUP BY doc_id, shingle),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.total, b.total
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.total + b.total)),
reached AS (
    FROM links
    UNION SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, min(other_id) AS class_id, class_id < doc_id AS is_duplicate
FROM reached GROUP BY doc_id"""
