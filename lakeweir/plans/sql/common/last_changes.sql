-- uses: changes
SELECT *, count(*) OVER (PARTITION BY topic, id) - 1 AS superseded
FROM changes
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY ts_ms DESC, lsn DESC NULLS LAST) = 1
