SELECT year, month, day, count(*) AS row_count,
       count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM lake_usuarios
GROUP BY year, month, day
