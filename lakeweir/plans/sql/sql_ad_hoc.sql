SELECT estado, count(*) AS users, count(*) FILTER (in_lake) AS users_in_lake, sum(purchases)::BIGINT AS purchases,
       sum(payments)::BIGINT AS payments
FROM (SELECT (SELECT min(upper(trim(estado, ' '))) FROM endereco WHERE usuario_id = u.id) AS estado,
             u.id IN (SELECT id FROM lake_usuarios) AS in_lake,
             (SELECT count(*) FROM compras WHERE usuario_id = u.id) AS purchases,
             (SELECT count(*) FROM pagamento JOIN compras ON compra_id = compras.id WHERE usuario_id = u.id) AS payments
      FROM usuario AS u)
GROUP BY estado
