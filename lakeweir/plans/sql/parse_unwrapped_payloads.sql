-- uses: record_objects
WITH read AS (
    SELECT *, [CASE WHEN json_type(value, path) LIKE '%BIGINT' THEN try_cast(value ->> path AS BIGINT) END
               FOR path IN ['$.after.idade', '$.after.created_at', '$.after.updated_at', '$.ts_ms', '$.source.lsn',
                            '$.source.ts_ms']] AS integers
    FROM record_objects
    WHERE topic = 'postgres.usuario.usuario' AND (value ->> '$.op') IS NOT NULL AND (value ->> '$.payload') IS NULL
)
SELECT DISTINCT partition_no, record_offset, record_ts, value ->> '$.after.id' AS id, value ->> '$.after.nome' AS nome,
       value ->> '$.after.sobrenome' AS sobrenome, try_cast(integers[1] AS INTEGER) AS idade,
       value ->> '$.after.telefone' AS telefone, value ->> '$.after.email' AS email,
       integers[2] AS created_at, integers[3] AS updated_at, value ->> '$.op' AS op, integers[4] AS ts_ms,
       integers[5] AS lsn, integers[6] AS commit_ms
FROM read
