SELECT topic, partition_no, count(*) AS records, count(*) - count(record_value) AS tombstones,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes, count(DISTINCT record_key) AS distinct_keys,
       max(key_records) AS top_key_records, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (SELECT *, count(record_key) OVER (PARTITION BY topic, partition_no, record_key) AS key_records
      FROM (SELECT DISTINCT ON (topic, partition_no, record_offset, record_ts) * FROM topic_records))
GROUP BY topic, partition_no
