-- uses: daily_user_changes
SELECT * EXCLUDE (is_change),
       CASE WHEN NOT is_change THEN 'kept'
            WHEN count(*) OVER same_key = 2 THEN 'replaced' ELSE 'inserted' END AS outcome
FROM (SELECT *, false AS is_change FROM lake_usuarios UNION ALL SELECT *, true FROM daily_user_changes)
WINDOW same_key AS (PARTITION BY id, year, month, day)
QUALIFY row_number() OVER (same_key ORDER BY ts_ms DESC, is_change DESC) = 1
