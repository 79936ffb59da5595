SELECT partition_no, record_offset, record_ts, decode(record_key) AS key_text, decode(record_value) AS value_text
FROM topic_records
WHERE topic = 'postgres.usuario.usuario'
