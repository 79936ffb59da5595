SELECT topic, id, 'r' AS op, 1710201600000 AS ts_ms, image::VARCHAR AS after_json
FROM (
    SELECT 'postgres.usuario.usuario' AS topic, id, to_json(t) AS image
    FROM (SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at) FROM usuario) AS t
    UNION ALL
    SELECT 'postgres.usuario.endereco', id, to_json(t)
    FROM (SELECT * REPLACE (epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at) FROM endereco) AS t
    UNION ALL
    SELECT 'postgres.compras.compras', id, to_json(t)
    FROM (SELECT * REPLACE (epoch_us(expira_em) AS expira_em, epoch_us(created_at) AS created_at,
                            epoch_us(updated_at) AS updated_at) FROM compras) AS t
    UNION ALL
    SELECT 'postgres.compras.pagamento', id, to_json(t) FROM pagamento AS t
)
