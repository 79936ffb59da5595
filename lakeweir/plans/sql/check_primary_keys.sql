SELECT id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
       count(*) - count(line_id) AS existing_rows, count(line_id) AS staged_rows,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT id, line_id FROM usuario_loads UNION ALL SELECT id, NULL FROM usuario)
GROUP BY id
HAVING id IS NULL OR count(*) > 1
