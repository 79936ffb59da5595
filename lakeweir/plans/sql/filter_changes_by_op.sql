-- uses: changes
SELECT topic, id, ts_ms, lsn, op, strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS captured_at
FROM changes
WHERE op = 'd'
