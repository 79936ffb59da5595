-- uses: end_offsets
SELECT *, end_offset - previous_offset AS advance,
       CASE sign(advance) WHEN 1 THEN 'advanced' WHEN 0 THEN 'idle' WHEN -1 THEN 'reset' ELSE 'first' END AS movement
FROM (SELECT run_id, batch_no, topic, partition_no, end_offset, batch_ms,
             lag(end_offset) OVER (PARTITION BY run_id, topic, partition_no ORDER BY batch_no) AS previous_offset
      FROM end_offsets)
