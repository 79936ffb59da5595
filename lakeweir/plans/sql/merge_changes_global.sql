-- uses: last_versions
SELECT * EXCLUDE (origin), ts_ms / 1000 AS ts_unix, year(epoch_ms(ts_ms))::INTEGER AS year,
       month(epoch_ms(ts_ms))::INTEGER AS month, day(epoch_ms(ts_ms))::INTEGER AS day, origin
FROM last_versions
WHERE op <> 'd'
