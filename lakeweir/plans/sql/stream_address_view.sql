-- uses: last_log_rows
WITH users AS (
    FROM usuario WHERE id NOT IN (SELECT row_id FROM last_log_rows WHERE source_table = 'usuario.usuario')
    UNION ALL
    SELECT row_id, new_usuario.* FROM last_log_rows WHERE source_table = 'usuario.usuario' AND op <> 'd'
), addresses AS (
    FROM endereco WHERE id NOT IN (SELECT row_id FROM last_log_rows WHERE source_table = 'usuario.endereco')
    UNION ALL
    SELECT row_id, new_endereco.* FROM last_log_rows WHERE source_table = 'usuario.endereco' AND op <> 'd'
)
SELECT addresses.id AS address_id, usuario_id, rua_logradouro, numero, cidade, estado, nome, sobrenome, email
FROM addresses JOIN users ON usuario_id = users.id
