-- uses: last_log_rows
WITH changed AS (SELECT row_id AS id, new_compras.*, lsn, op FROM last_log_rows WHERE source_table = 'compras.compras')
SELECT *, NULL::BIGINT AS last_lsn FROM compras ANTI JOIN changed USING (id)
UNION ALL
SELECT * EXCLUDE (op) FROM changed WHERE op <> 'd'
