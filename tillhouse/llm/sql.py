"""Brute-force DuckDB SQL reference implementations of two corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, words[start : start + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)
),
places AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
phrases AS (SELECT doc, place, run[1 : width] AS phrase FROM places, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase)),
findings AS (SELECT doc, count(DISTINCT hit) AS n_hit, list(DISTINCT item_id) AS ids FROM hits GROUP BY doc),
listed AS (
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, list_distinct(coalesce(ids, [])) AS ids
    FROM docs LEFT JOIN findings USING (doc)
)
SELECT doc_id, n_words, n_hit, len(ids) AS n_items,
    sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM listed
"""

# Assumes that `vec_id` is unique and all vectors have the same dimension.
EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner FROM usable AS one, usable AS other
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS member FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = member
),
components AS (SELECT vec_id, min(member)::BIGINT AS component_id FROM reached GROUP BY vec_id)
SELECT vec_id, count(partner) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id)
GROUP BY vec_id, component_id
"""
