-- uses: readable_batches
SELECT runs.*,
       CASE WHEN last_planned IS NULL THEN 'fresh' WHEN offsets IS NULL THEN 'corrupt'
            WHEN committed_at IS NULL THEN 'replay' ELSE 'continue' END AS restart_mode,
       CASE restart_mode WHEN 'fresh' THEN 0 WHEN 'replay' THEN last_planned
                         WHEN 'continue' THEN last_planned + 1 END AS next_batch
FROM (SELECT run_id, max(batch_no) FILTER (kind = 'offsets') AS last_planned,
             max(batch_no) FILTER (kind = 'commits') AS last_committed
      FROM run_files GROUP BY run_id) AS runs
LEFT JOIN readable_batches ON readable_batches.run_id = runs.run_id AND batch_no = last_planned
