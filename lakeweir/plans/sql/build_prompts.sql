-- uses: nearest
SELECT question_id, count(hit_rank)::INTEGER AS hit_count,
       string_agg(coalesce(passage_text, ''), e'\n\n' ORDER BY hit_rank) AS context,
       e'Context:\n' || context || e'\n\nQuestion: ' || question_text || e'\nAnswer:' AS prompt
FROM questions LEFT JOIN nearest USING (question_id) LEFT JOIN passages USING (passage_id)
WHERE NOT regexp_full_match(question_text, '[ \t\r\n]*')
GROUP BY question_id, question_text
