-- uses: table_columns
-- The members of a payload that must be objects or integers.
SELECT topic, list({'path': path, 'kind': kind}) AS members
FROM (
    SELECT topic, unnest(['$.before.' || name, '$.after.' || name]) AS path, kind
    FROM table_columns WHERE kind <> 'text'
    UNION
    SELECT topic, unnest(['$.before', '$.after', '$.source', '$.transaction']), 'object' FROM table_columns
    UNION
    SELECT topic, unnest(['$.ts_ms', '$.source.ts_ms', '$.source.txId', '$.source.lsn', '$.source.xmin',
                          '$.transaction.total_order', '$.transaction.data_collection_order']), 'bigint'
    FROM table_columns
)
GROUP BY topic
