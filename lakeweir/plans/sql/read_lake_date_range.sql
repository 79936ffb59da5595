SELECT id, make_date(year, month, day) AS stored_date, nome, sobrenome, idade, telefone, email,
       CASE WHEN COLUMNS('ted_at') BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamp(COLUMNS('ted_at')) END,
       op, ts_ms
FROM lake_usuarios
WHERE stored_date BETWEEN DATE '2023-12-28' AND DATE '2024-01-10'
