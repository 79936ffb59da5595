-- uses: user_changes
-- Each user's last change of every UTC day, as a lake row.
SELECT * EXCLUDE (lsn), ts_ms / 1000 AS ts_unix,
       year(epoch_ms(ts_ms))::INTEGER AS year, month(epoch_ms(ts_ms))::INTEGER AS month,
       day(epoch_ms(ts_ms))::INTEGER AS day
FROM user_changes
QUALIFY row_number() OVER (PARTITION BY id, ts_ms // 86400000 ORDER BY ts_ms DESC, lsn DESC NULLS LAST) = 1
