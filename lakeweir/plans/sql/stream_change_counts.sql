-- uses: changes
SELECT date_trunc('hour', epoch_ms(ts_ms)) AS window_start, topic, op, count(*) AS changes,
       max(ts_ms - commit_ms) AS max_lag_ms
FROM changes
GROUP BY ALL
