-- uses: last_changes
SELECT topic, id, op, ts_ms, lsn,
       CASE WHEN topic <> 'postgres.compras.pagamento' THEN (image ->> 'updated_at')::BIGINT END AS updated_at,
       superseded
FROM last_changes
