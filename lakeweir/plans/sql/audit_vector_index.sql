SELECT passage_id, source_id,
       CASE WHEN embedding IS NULL THEN 'no_vector'
            WHEN len(embedding) <> 64 THEN 'wrong_length'
            WHEN len([x FOR x IN embedding IF isfinite(x)]) < 64 THEN 'not_finite'
            WHEN len([x FOR x IN embedding IF x = 0]) = 64 THEN 'zero_vector'
            WHEN regexp_full_match(coalesce(passage_text, ''), '[ \t\r\n]*') THEN 'blank_text' END AS problem,
       len(embedding)::INTEGER AS dimensions
FROM passages
WHERE problem IS NOT NULL
