-- uses: changes
SELECT topic, id, late.ts_ms, late.lsn, late.op, late.record_ts AS arrived_at,
       max(newer.ts_ms - late.ts_ms) AS behind_ms
FROM changes AS late JOIN changes AS newer USING (topic, id)
WHERE newer.record_ts < late.record_ts
  AND (newer.ts_ms > late.ts_ms
       OR newer.ts_ms = late.ts_ms AND (newer.lsn > late.lsn OR late.lsn IS NULL AND newer.lsn IS NOT NULL))
GROUP BY ALL
