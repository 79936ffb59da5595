-- Every usable question with every usable passage: the brute force that the search must agree with.
WITH vectors AS (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding)
    FROM (FROM questions UNION ALL BY NAME FROM passages)
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT q.question_id, p.passage_id, p.page_no, q.source_id = p.source_id AS same_document,
       round(list_distance(q.embedding, p.embedding), 6) AS distance
FROM vectors AS q JOIN vectors AS p ON q.question_id IS NOT NULL AND p.passage_id IS NOT NULL
