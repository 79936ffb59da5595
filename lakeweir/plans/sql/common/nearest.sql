-- uses: distances
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, passage_id)::INTEGER AS hit_rank,
       passage_id, distance
FROM distances
QUALIFY hit_rank <= 4
