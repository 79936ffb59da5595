-- uses: log_rows
SELECT * EXCLUDE (lsn)
FROM (SELECT *, 'r' AS op, 1710201600000 AS ts_ms, 0 AS lsn FROM usuario
      UNION ALL
      SELECT row_id, new_usuario.*, op, epoch_us(commit_ts) // 1000, lsn
      FROM log_rows WHERE source_table = 'usuario.usuario' AND follows_extract)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1 AND op <> 'd'
