"""Reference implementations of two reports in plain DuckDB SQL.

The queries favor clarity over speed, and the tests use them to compute expected results. The
other reports depend on a fitted model or an automaton, which cannot be expressed in SQL.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
), runs AS (
    SELECT row_no, place, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (phrase)
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM docs LEFT JOIN totals USING (row_no)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM places WINDOW onward AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT one.row_no AS a, other.row_no AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON one.row_no = a JOIN sizes other ON other.row_no = b
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)
      AND one.doc_id IS NOT NULL AND other.doc_id IS NOT NULL
), reach(row_no, reached_id) AS (
    SELECT row_no, doc_id FROM docs
    UNION
    SELECT b, reached_id FROM reach JOIN links ON a = row_no
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM sizes JOIN reach USING (row_no) GROUP BY row_no, doc_id, n_shingles
"""
