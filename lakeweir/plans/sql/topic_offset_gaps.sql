SELECT *, CASE WHEN record_offset > previous_offset THEN 'gap' ELSE 'reset' END AS kind,
       CASE WHEN kind = 'gap' THEN record_offset - previous_offset - 1 END AS missing_offsets
FROM (SELECT *, lag(record_offset) OVER arrival AS previous_offset, lag(record_ts) OVER arrival AS previous_ts
      FROM (SELECT DISTINCT topic, partition_no, record_offset, record_ts FROM topic_records)
      WINDOW arrival AS (PARTITION BY topic, partition_no ORDER BY record_ts, record_offset))
WHERE record_offset <> previous_offset + 1
