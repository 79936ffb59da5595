SELECT DISTINCT ON (lsn) *, schema_name || '.' || table_name AS source_table,
       commit_ts >= TIMESTAMP '2024-03-12' AS follows_extract
FROM wal_changes
