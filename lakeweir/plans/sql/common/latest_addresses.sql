SELECT *, count(*) OVER (PARTITION BY usuario_id) AS addresses
FROM endereco
QUALIFY row_number() OVER (PARTITION BY usuario_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
