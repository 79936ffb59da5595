-- uses: user_changes
SELECT user_changes.*, records
FROM user_changes
JOIN (SELECT id, sum(deliveries)::BIGINT AS records FROM changes WHERE topic = 'postgres.usuario.usuario' GROUP BY id)
    USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC NULLS LAST) = 1
