-- uses: log_rows
WITH images AS (
    SELECT lsn, to_json(struct_pack(*COLUMNS(* EXCLUDE (lsn)))) AS image
    FROM (SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at)
          FROM (SELECT lsn, row_id AS id, new_usuario.* FROM log_rows WHERE source_table = 'usuario.usuario'))
    UNION ALL
    SELECT lsn, to_json(struct_pack(*COLUMNS(* EXCLUDE (lsn))))
    FROM (SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at)
          FROM (SELECT lsn, row_id AS id, new_endereco.* FROM log_rows WHERE source_table = 'usuario.endereco'))
    UNION ALL
    SELECT lsn, to_json(struct_pack(*COLUMNS(* EXCLUDE (lsn))))
    FROM (SELECT * REPLACE (epoch_us(expira_em) AS expira_em, epoch_us(created_at) AS created_at,
                            epoch_us(updated_at) AS updated_at)
          FROM (SELECT lsn, row_id AS id, new_compras.* FROM log_rows WHERE source_table = 'compras.compras'))
    UNION ALL
    SELECT lsn, to_json(struct_pack(*COLUMNS(* EXCLUDE (lsn))))
    FROM (SELECT lsn, row_id AS id, new_pagamento.* FROM log_rows WHERE source_table = 'compras.pagamento')
)
SELECT lsn, 'postgres.' || source_table AS topic,
       to_json({'schema': NULL, 'payload': {'id': row_id}})::VARCHAR AS key_json,
       to_json({'schema': NULL, 'payload': {
           'before': CASE WHEN op = 'd' THEN {'id': row_id} END,
           'after': CASE WHEN op <> 'd' THEN image END,
           'source': {'name': 'postgres', 'ts_ms': epoch_us(commit_ts) // 1000, 'schema': schema_name,
                      'table': table_name, 'txId': tx_id, 'lsn': lsn},
           'op': op,
           'ts_ms': epoch_us(commit_ts) // 1000}})::VARCHAR AS value_json
FROM log_rows JOIN images USING (lsn)
