-- uses: user_changes
SELECT * EXCLUDE (ts_unix, year, month, day, lsn),
       row_number() OVER (PARTITION BY id ORDER BY ts_ms, origin, year, month, day, lsn NULLS FIRST) AS version_no
FROM (SELECT *, 'lake' AS origin FROM lake_usuarios UNION ALL BY NAME SELECT *, 'topic' AS origin FROM user_changes)
