-- uses: run_files
SELECT planned.run_id, planned.batch_no, planned.modified_at AS planned_at, finished.modified_at AS committed_at,
       try((planned.lines[2] ->> '$.batchTimestampMs')::BIGINT) AS batch_ms,
       try(planned.lines[3]::JSON::MAP(VARCHAR, MAP(INTEGER, BIGINT))) AS offsets
FROM run_files AS planned
LEFT JOIN (FROM run_files WHERE kind = 'commits') AS finished USING (run_id, batch_no)
WHERE planned.kind = 'offsets' AND planned.lines[1] = 'v1' AND offsets IS NOT NULL
