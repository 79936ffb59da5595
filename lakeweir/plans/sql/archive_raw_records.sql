SELECT DISTINCT topic, partition_no, record_offset, record_ts, sha256(record_key) AS key_sha256,
       sha256(record_value) AS value_sha256, octet_length(record_value) AS value_bytes
FROM topic_records
WHERE topic = 'postgres.usuario.usuario'
