-- uses: user_versions
WITH states AS (
    SELECT id, max(ts_ms) AS ts_ms, last(state ORDER BY version_no) AS at_end,
           last(state ORDER BY version_no) FILTER (ts_ms <= epoch_ms(TIMESTAMP '2024-02-10')) AS at_start
    FROM (SELECT *, CASE WHEN op <> 'd'
                         THEN struct_pack(nome, sobrenome, idade, telefone, email, created_at, updated_at) END AS state
          FROM user_versions WHERE ts_ms <= epoch_ms(TIMESTAMP '2024-03-01'))
    GROUP BY id
)
SELECT id, at_end.*, CASE WHEN at_start IS NULL THEN 'c' WHEN at_end IS NULL THEN 'd' ELSE 'u' END AS net_op, ts_ms
FROM states
WHERE at_start IS DISTINCT FROM at_end
