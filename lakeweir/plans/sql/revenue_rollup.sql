-- uses: priced_purchases
SELECT ['method', 'month', NULL, 'total'][grouping(purchase_month, payment_method) + 1] AS grain,
       purchase_month, payment_method, count(*) AS purchases, count(*) - count(amount) AS unreadable_values,
       count(*) FILTER (status_pagamento = 'Pago') AS paid_purchases,
       coalesce(sum(amount) FILTER (status_pagamento = 'Pago'), 0)::DECIMAL(28, 2) AS paid_total,
       count(DISTINCT usuario_id) AS buyers
FROM (SELECT *, coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS purchase_month,
             coalesce(nullif(lower(trim(metodo_pagamento, ' ')), ''), 'unknown') AS payment_method
      FROM priced_purchases)
GROUP BY ROLLUP (purchase_month, payment_method)
