-- uses: end_offsets
WITH batches AS (
    SELECT run_id, batch_no, lag(batch_no) OVER (PARTITION BY run_id ORDER BY batch_no) AS previous_no,
           epoch_us(committed_at) // 1000 - epoch_us(planned_at) // 1000 AS duration_ms
    FROM readable_batches
)
SELECT *, CASE WHEN duration_ms > 0 THEN records * 1000 / duration_ms END AS records_per_second,
       duration_ms > 2000 AS overran
FROM (SELECT run_id, batch_no,
             (SELECT coalesce(sum(greatest(this.end_offset - earlier.end_offset, 0)), 0)::BIGINT
              FROM end_offsets AS this JOIN end_offsets AS earlier USING (run_id, topic, partition_no)
              WHERE run_id = batches.run_id AND this.batch_no = batches.batch_no AND earlier.batch_no = previous_no)
                 AS records,
             duration_ms
      FROM batches
      WHERE previous_no IS NOT NULL)
