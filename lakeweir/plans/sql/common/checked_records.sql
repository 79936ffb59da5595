-- uses: record_objects, typed_members
SELECT topic, partition_no, record_offset, record_ts, octet_length(record_value) AS value_bytes,
       json_extract(value, '$.payload') AS payload,
       payload ->> '$.op' AS op,
       try_cast(payload ->> '$.ts_ms' AS BIGINT) AS ts_ms,
       CASE WHEN op = 'd' THEN payload ->> '$.before.id' ELSE payload ->> '$.after.id' END AS id,
       CASE WHEN value IS NULL THEN 'malformed'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            WHEN list_bool_or([
                CASE WHEN coalesce(json_type(payload, m.path), 'NULL') = 'NULL' THEN false
                     WHEN m.kind = 'object' THEN json_type(payload, m.path) <> 'OBJECT'
                     WHEN json_type(payload, m.path) NOT LIKE '%BIGINT' THEN true
                     WHEN m.kind = 'int' THEN try_cast(payload ->> m.path AS INTEGER) IS NULL
                     ELSE try_cast(payload ->> m.path AS BIGINT) IS NULL END
                FOR m IN members]) THEN 'mistyped'
            WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
            WHEN ts_ms IS NULL OR ts_ms NOT BETWEEN 0 AND 253402300799999 THEN 'no_time'
            WHEN id IS NULL THEN 'no_id' END AS reason
FROM record_objects JOIN typed_members USING (topic)
WHERE record_value IS NOT NULL
