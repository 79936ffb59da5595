-- uses: checked_records
SELECT topic, record_ts, id, op, ts_ms, payload,
       try_cast(payload ->> '$.source.lsn' AS BIGINT) AS lsn,
       try_cast(payload ->> '$.source.ts_ms' AS BIGINT) AS commit_ms,
       CASE WHEN op <> 'd' THEN json_extract(payload, '$.after') END AS image
FROM checked_records
WHERE reason IS NULL
