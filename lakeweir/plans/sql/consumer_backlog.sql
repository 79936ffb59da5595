-- uses: end_offsets
WITH records AS (SELECT DISTINCT topic, partition_no, record_offset, record_ts FROM topic_records)
SELECT run_id, topic, partition_no, batch_no, end_offset AS committed_offset,
       last(record_offset ORDER BY record_ts, record_offset) + 1 AS log_end_offset,
       log_end_offset - end_offset AS offset_lag, count(*) FILTER (record_ts > planned_at) AS later_records
FROM end_offsets
JOIN (SELECT run_id, max(batch_no) AS batch_no FROM readable_batches WHERE committed_at IS NOT NULL GROUP BY run_id)
    USING (run_id, batch_no)
LEFT JOIN records USING (topic, partition_no)
GROUP BY run_id, topic, partition_no, batch_no, end_offset
