-- uses: last_changes
SELECT split_part(topic, '.', 3) AS table_name, id, ts_ms, lsn,
       CASE table_name
           WHEN 'usuario' THEN to_json(from_json(image, '{"id": "TEXT", "nome": "TEXT", "sobrenome": "TEXT",
               "idade": "INT", "telefone": "TEXT", "email": "TEXT", "created_at": "BIGINT", "updated_at": "BIGINT"}'))
           WHEN 'endereco' THEN to_json(from_json(image, '{"id": "TEXT", "usuario_id": "TEXT",
               "rua_logradouro": "TEXT", "numero": "INT", "cidade": "TEXT", "estado": "TEXT", "pais": "TEXT",
               "created_at": "BIGINT", "updated_at": "BIGINT"}'))
           WHEN 'compras' THEN to_json(from_json(image, '{"id": "TEXT", "usuario_id": "TEXT", "valor": "TEXT",
               "metodo_pagamento": "TEXT", "status_pedido": "TEXT", "status_pagamento": "TEXT",
               "expira_em": "BIGINT", "created_at": "BIGINT", "updated_at": "BIGINT"}'))
           ELSE to_json(from_json(image, '{"id": "TEXT", "compra_id": "TEXT", "status": "TEXT"}'))
       END::VARCHAR AS row_json
FROM last_changes
WHERE op <> 'd'
