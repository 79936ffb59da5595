-- uses: readable_batches
SELECT run_id, batch_no, batch_ms, planned_at, topic,
       unnest(map_keys(partitions)) AS partition_no, unnest(map_values(partitions)) AS end_offset
FROM (SELECT *, unnest(map_keys(offsets)) AS topic, unnest(map_values(offsets)) AS partitions FROM readable_batches)
