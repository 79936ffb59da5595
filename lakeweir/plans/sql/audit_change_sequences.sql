-- uses: changes
SELECT * EXCLUDE (previous_lsn),
       CASE WHEN previous_op IS NULL OR lsn = previous_lsn THEN NULL
            WHEN lsn < previous_lsn THEN 'lsn_backwards'
            WHEN op = 'c' AND previous_op <> 'd' THEN 'create_on_live_row'
            WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'change_after_delete' END AS problem
FROM (SELECT topic, id, ts_ms, lsn, op, lag(op) OVER in_order AS previous_op,
             lag(ts_ms) OVER in_order AS previous_ts_ms, lag(lsn) OVER in_order AS previous_lsn
      FROM changes
      WINDOW in_order AS (PARTITION BY topic, id ORDER BY ts_ms, lsn NULLS FIRST))
WHERE problem IS NOT NULL
