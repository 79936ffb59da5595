WITH counts AS (
    SELECT kind, id, term, count(*) AS occurrences
    FROM (SELECT kind, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
          FROM (SELECT 'passage' AS kind, passage_id AS id, passage_text AS text FROM passages
                UNION ALL SELECT 'question', question_id, question_text FROM questions))
    GROUP BY ALL
), terms AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM passages)) / (1 + count(*))) AS idf
    FROM counts WHERE kind = 'passage' GROUP BY term
), weights AS (
    SELECT kind, id, term,
           occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY kind, id)) AS weight
    FROM counts JOIN terms USING (term)
), scores AS (
    SELECT q.id AS question_id, p.id AS passage_id, round(sum(q.weight * p.weight), 6) AS score
    FROM weights AS q JOIN weights AS p USING (term)
    WHERE q.kind = 'question' AND p.kind = 'passage'
    GROUP BY ALL
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, passage_id)::INTEGER AS hit_rank,
       passage_id, score
FROM scores
QUALIFY hit_rank <= 4
