-- uses: last_versions
SELECT table_name, owned.id, user_id, ts_ms AS deleted_ms
FROM (SELECT 'usuario' AS table_name, id, id AS user_id FROM usuario
      UNION ALL SELECT 'endereco', id, usuario_id FROM endereco
      UNION ALL SELECT 'compras', id, usuario_id FROM compras
      UNION ALL SELECT 'pagamento', pagamento.id, usuario_id FROM pagamento JOIN compras ON compra_id = compras.id
) AS owned
JOIN last_versions ON last_versions.id = user_id AND op = 'd'
