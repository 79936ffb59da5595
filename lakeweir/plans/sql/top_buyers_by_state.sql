-- uses: priced_purchases, latest_addresses
SELECT estado, row_number() OVER (PARTITION BY estado ORDER BY paid_total DESC, usuario_id)::INTEGER AS buyer_rank,
       usuario_id, nome, paid_purchases, paid_total
FROM (SELECT usuario_id, count(*) AS paid_purchases, sum(amount)::DECIMAL(28, 2) AS paid_total
      FROM priced_purchases WHERE status_pagamento = 'Pago' AND amount IS NOT NULL GROUP BY usuario_id)
JOIN (SELECT usuario_id, upper(trim(estado, ' ')) AS estado FROM latest_addresses) USING (usuario_id)
JOIN usuario ON id = usuario_id
WHERE estado <> ''
QUALIFY buyer_rank <= 10
