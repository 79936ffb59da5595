-- uses: user_changes
WITH paused AS (
    SELECT id, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS pause FROM user_changes WHERE op = 'u'
)
SELECT id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS updates
FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY id ORDER BY ts_ms) AS session_no FROM paused)
GROUP BY id, session_no
