-- uses: last_versions
WITH compared AS (
    SELECT coalesce(s.id, r.id) AS id, s.id IS NOT NULL AS in_source,
           coalesce(r.op <> 'd', false) AS in_replica, r.ts_ms,
           nullif(concat_ws(',', CASE WHEN s.nome IS DISTINCT FROM r.nome THEN 'nome' END,
                            CASE WHEN s.sobrenome IS DISTINCT FROM r.sobrenome THEN 'sobrenome' END,
                            CASE WHEN s.idade IS DISTINCT FROM r.idade THEN 'idade' END,
                            CASE WHEN s.telefone IS DISTINCT FROM r.telefone THEN 'telefone' END,
                            CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
                            CASE WHEN epoch_us(s.created_at) IS DISTINCT FROM r.created_at THEN 'created_at' END,
                            CASE WHEN epoch_us(s.updated_at) IS DISTINCT FROM r.updated_at THEN 'updated_at' END),
                  '') AS unequal
    FROM usuario AS s FULL JOIN last_versions AS r ON s.id = r.id
)
SELECT id, CASE WHEN NOT in_replica THEN 'only_source' WHEN NOT in_source THEN 'only_replica'
                WHEN unequal IS NULL THEN 'equal' ELSE 'different' END AS verdict,
       CASE WHEN verdict = 'different' THEN unequal END AS differing_columns, ts_ms AS replica_ts_ms
FROM compared
WHERE in_source OR in_replica
