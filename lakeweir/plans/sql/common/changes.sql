-- uses: valid_records
-- Each change once, as it first arrived, with the number of its deliveries.
SELECT *, count(*) OVER (PARTITION BY topic, id, ts_ms, lsn) AS deliveries
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY topic, id, ts_ms, lsn ORDER BY record_ts) = 1
