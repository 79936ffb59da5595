SELECT * EXCLUDE (expira_em),
       CASE WHEN paid_payments > 1 THEN 'paid_twice'
            WHEN status_pagamento = 'Pago' AND paid_payments = 0 THEN 'payment_missing'
            WHEN paid_payments = 1 AND status_pagamento IS DISTINCT FROM 'Pago' THEN 'status_stale'
            WHEN status_pagamento = 'Pendente' AND expira_em < TIMESTAMP '2024-03-12' THEN 'overdue' END AS problem
FROM (SELECT compras.id AS purchase_id, status_pagamento, expira_em, count(pagamento.id) AS payments,
             count(*) FILTER (status = 'Pago') AS paid_payments
      FROM compras LEFT JOIN pagamento ON compra_id = compras.id
      GROUP BY ALL)
WHERE problem IS NOT NULL
