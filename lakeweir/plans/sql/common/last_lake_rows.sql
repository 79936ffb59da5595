SELECT *, count(*) OVER (PARTITION BY id) AS stored_rows
FROM lake_usuarios
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, year DESC, month DESC, day DESC) = 1
