-- uses: changes
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS purchases,
       avg(duration) / 1000 AS mean_seconds, max(duration) AS max_ms
FROM (SELECT id, lag(image ->> 'status_pedido') OVER in_order AS from_status, image ->> 'status_pedido' AS to_status,
             ts_ms - lag(ts_ms) OVER in_order AS duration
      FROM changes WHERE topic = 'postgres.compras.compras'
      WINDOW in_order AS (PARTITION BY id ORDER BY ts_ms, lsn NULLS FIRST))
WHERE from_status <> to_status
GROUP BY ALL
