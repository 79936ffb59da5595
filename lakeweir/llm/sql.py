"""DuckDB SQL reference implementations of two corpus queries, used to verify results in tests."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
           doc_id = max(doc_id) OVER same_text AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
    WINDOW same_text AS (PARTITION BY lowered)
"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS (
        SELECT doc_id, {_WORDS_SQL} AS words FROM documents
    ), windows AS (
        SELECT item_id, least(len(words), 10) AS size,
               unnest([array_to_string(words[place:place + 9], ' ') FOR place IN range(1, greatest(len(words) - 8, 2))])
                   AS phrase
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)
        WHERE len(words) > 0
    ), runs AS (
        SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
        FROM texts, (SELECT DISTINCT size FROM windows)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + size)) AS word_no
              FROM runs JOIN windows USING (size, phrase))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(item_ids, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""
