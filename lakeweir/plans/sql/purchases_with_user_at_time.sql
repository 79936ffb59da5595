-- uses: user_versions
SELECT compras.id AS purchase_id, usuario_id, compras.created_at,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' ELSE 'live' END AS user_state,
       ts_ms AS version_ts_ms, CASE WHEN op <> 'd' THEN COLUMNS(['nome', 'sobrenome', 'idade', 'telefone', 'email']) END
FROM compras LEFT JOIN user_versions ON usuario_id = user_versions.id AND epoch_ms(ts_ms) <= compras.created_at
QUALIFY row_number() OVER (PARTITION BY compras.id ORDER BY version_no DESC) = 1
