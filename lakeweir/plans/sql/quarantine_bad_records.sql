-- uses: checked_records
SELECT DISTINCT topic, partition_no, record_offset, record_ts, value_bytes, reason
FROM checked_records
WHERE reason IS NOT NULL
