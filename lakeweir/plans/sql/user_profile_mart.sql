-- uses: priced_purchases, latest_addresses
SELECT usuario.id, email, coalesce(addresses, 0) AS addresses, cidade, estado, coalesce(purchases, 0) AS purchases,
       last_purchase_at, coalesce(paid_total, 0)::DECIMAL(28, 2) AS paid_total, coalesce(payments, 0) AS payments,
       coalesce(rejected_payments, 0) AS rejected_payments
FROM usuario
LEFT JOIN latest_addresses ON latest_addresses.usuario_id = usuario.id
LEFT JOIN (SELECT usuario_id, count(*) AS purchases, max(created_at) AS last_purchase_at,
                  sum(amount) FILTER (status_pagamento = 'Pago') AS paid_total
           FROM priced_purchases GROUP BY usuario_id) AS bought ON bought.usuario_id = usuario.id
LEFT JOIN (SELECT usuario_id, count(*) AS payments, count(*) FILTER (status = 'Rejeitado') AS rejected_payments
           FROM pagamento JOIN compras ON compra_id = compras.id GROUP BY usuario_id) AS attempts
    ON attempts.usuario_id = usuario.id
