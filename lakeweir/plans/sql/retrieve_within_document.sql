-- uses: distances
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, passage_id)::INTEGER AS hit_rank,
       passage_id, page_no, distance
FROM distances
WHERE same_document
QUALIFY hit_rank <= 4
