-- uses: changes
SELECT id, ts_ms, lsn, op,
       payload ->> '$.before.id' AS before_id,
       payload ->> '$.before.nome' AS before_nome,
       payload ->> '$.before.sobrenome' AS before_sobrenome,
       (payload ->> '$.before.idade')::INTEGER AS before_idade,
       payload ->> '$.before.telefone' AS before_telefone,
       payload ->> '$.before.email' AS before_email,
       (payload ->> '$.before.created_at')::BIGINT AS before_created_at,
       (payload ->> '$.before.updated_at')::BIGINT AS before_updated_at,
       payload ->> '$.source.version' AS source_version,
       payload ->> '$.source.connector' AS source_connector,
       payload ->> '$.source.name' AS source_name,
       payload ->> '$.source.snapshot' AS source_snapshot,
       payload ->> '$.source.db' AS source_db,
       payload ->> '$.source.sequence' AS source_sequence,
       payload ->> '$.source.schema' AS source_schema,
       payload ->> '$.source.table' AS source_table,
       commit_ms AS source_ts_ms,
       (payload ->> '$.source.txId')::BIGINT AS source_tx_id,
       (payload ->> '$.source.xmin')::BIGINT AS source_xmin,
       payload ->> '$.transaction.id' AS transaction_id,
       (payload ->> '$.transaction.total_order')::BIGINT AS total_order,
       (payload ->> '$.transaction.data_collection_order')::BIGINT AS data_collection_order
FROM changes
WHERE topic = 'postgres.usuario.usuario'
