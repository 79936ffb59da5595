-- uses: user_changes
WITH compared AS (
    SELECT id, ts_ms, lsn, op, lag(op) OVER in_order AS previous_op, details, lag(details) OVER in_order AS before
    FROM (SELECT *, [nome, sobrenome, idade::VARCHAR, telefone, email] AS details FROM user_changes)
    WINDOW in_order AS (PARTITION BY id ORDER BY ts_ms, lsn NULLS FIRST)
)
SELECT *
FROM (SELECT id, ts_ms, lsn, unnest(['nome', 'sobrenome', 'idade', 'telefone', 'email']) AS column_name,
             unnest(before) AS old_value, unnest(details) AS new_value
      FROM compared WHERE op = 'u' AND previous_op <> 'd')
WHERE old_value IS DISTINCT FROM new_value
