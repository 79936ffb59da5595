-- uses: last_changes
SELECT image ->> 'metodo_pagamento' AS metodo_pagamento, image ->> 'status_pagamento' AS status_pagamento,
       count(*) AS purchases,
       sum(CASE WHEN regexp_full_match(image ->> 'valor', ' *-?[0-9]{1,12}([.,][0-9]{1,2})? *')
                THEN replace(image ->> 'valor', ',', '.')::DECIMAL(18, 2) ELSE 0 END)::DECIMAL(28, 2) AS total_amount
FROM last_changes
WHERE topic = 'postgres.compras.compras' AND op <> 'd'
GROUP BY ALL
