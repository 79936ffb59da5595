-- uses: changes
SELECT id, image ->> 'nome' AS nome, image ->> 'sobrenome' AS sobrenome, (image ->> 'idade')::INTEGER AS idade,
       image ->> 'telefone' AS telefone, image ->> 'email' AS email,
       (image ->> 'created_at')::BIGINT AS created_at, (image ->> 'updated_at')::BIGINT AS updated_at, op, ts_ms, lsn
FROM changes
WHERE topic = 'postgres.usuario.usuario'
