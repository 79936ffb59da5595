SELECT *
FROM (SELECT 'endereco' AS child_table, child.id AS child_id, 'usuario' AS parent_table, usuario_id AS missing_id
      FROM endereco AS child ANTI JOIN usuario ON usuario_id = usuario.id
      UNION ALL
      SELECT 'compras', child.id, 'usuario', usuario_id
      FROM compras AS child ANTI JOIN usuario ON usuario_id = usuario.id
      UNION ALL
      SELECT 'pagamento', child.id, 'compras', compra_id
      FROM pagamento AS child ANTI JOIN compras ON compra_id = compras.id)
WHERE missing_id IS NOT NULL
