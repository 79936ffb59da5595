SELECT *, CASE WHEN regexp_full_match(valor, ' *-?[0-9]{1,12}([.,][0-9]{1,2})? *')
               THEN replace(valor, ',', '.')::DECIMAL(18, 2) END AS amount
FROM compras
