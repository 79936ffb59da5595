-- The declared columns of each table topic, with their types inside a change record.
SELECT topic, unnest(names) AS name,
       CASE WHEN name IN ('idade', 'numero') THEN 'int'
            WHEN name IN ('created_at', 'updated_at', 'expira_em') THEN 'bigint' ELSE 'text' END AS kind
FROM (VALUES
    ('postgres.usuario.usuario', ['id', 'nome', 'sobrenome', 'idade', 'telefone', 'email', 'created_at', 'updated_at']),
    ('postgres.usuario.endereco',
     ['id', 'usuario_id', 'rua_logradouro', 'numero', 'cidade', 'estado', 'pais', 'created_at', 'updated_at']),
    ('postgres.compras.compras',
     ['id', 'usuario_id', 'valor', 'metodo_pagamento', 'status_pedido', 'status_pagamento', 'expira_em', 'created_at',
      'updated_at']),
    ('postgres.compras.pagamento', ['id', 'compra_id', 'status'])
) AS tables(topic, names)
