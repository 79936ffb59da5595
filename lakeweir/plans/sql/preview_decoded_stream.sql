-- uses: record_objects
WITH read AS (
    SELECT *, json_extract(value, '$.payload') AS payload,
           [CASE WHEN json_type(payload, path) LIKE '%BIGINT' THEN try_cast(payload ->> path AS BIGINT) END
            FOR path IN ['$.after.idade', '$.after.created_at', '$.after.updated_at', '$.ts_ms']] AS integers,
           CASE WHEN integers[4] BETWEEN 0 AND 253402300799999 THEN epoch_ms(integers[4]) END AS captured
    FROM record_objects
    WHERE topic = 'postgres.usuario.usuario'
)
SELECT partition_no, record_offset, record_ts, payload ->> '$.after.id' AS id, payload ->> '$.after.nome' AS nome,
       payload ->> '$.after.sobrenome' AS sobrenome, try_cast(integers[1] AS INTEGER) AS idade,
       payload ->> '$.after.telefone' AS telefone, payload ->> '$.after.email' AS email,
       integers[2] AS created_at, integers[3] AS updated_at, payload ->> '$.op' AS op, integers[4] AS ts_ms,
       ts_ms / 1000 AS ts_unix, year(captured)::INTEGER AS year, month(captured)::INTEGER AS month,
       day(captured)::INTEGER AS day
FROM read
