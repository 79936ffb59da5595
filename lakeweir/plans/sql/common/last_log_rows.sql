-- uses: log_rows
-- The last log row of each table row after the extracts were taken.
SELECT * FROM log_rows WHERE follows_extract QUALIFY lsn = max(lsn) OVER (PARTITION BY source_table, row_id)
