WITH users AS (
    SELECT id, CASE WHEN list_max([length(x) FOR x IN [id, nome, sobrenome, telefone, email]]) > 255 THEN 'too_long'
                    ELSE 'loaded' END AS outcome
    FROM usuario
), addresses AS (
    SELECT CASE WHEN list_max([length(x) FOR x IN [id, usuario_id, rua_logradouro, cidade, estado, pais]]) > 255
                THEN 'too_long'
                WHEN usuario_id IS NOT NULL AND usuario_id NOT IN (SELECT id FROM users WHERE outcome = 'loaded')
                THEN 'orphan' ELSE 'loaded' END AS outcome
    FROM endereco
), purchases AS (
    SELECT id, CASE WHEN list_max([length(x) FOR x IN [id, usuario_id, valor, metodo_pagamento, status_pedido,
                                                       status_pagamento]]) > 255 THEN 'too_long'
                    WHEN usuario_id IS NOT NULL AND usuario_id NOT IN (SELECT id FROM users WHERE outcome = 'loaded')
                    THEN 'orphan' ELSE 'loaded' END AS outcome
    FROM compras
), payments AS (
    SELECT CASE WHEN list_max([length(x) FOR x IN [id, compra_id, status]]) > 255 THEN 'too_long'
                WHEN status NOT IN ('Pago', 'Rejeitado', 'Expirado') THEN 'bad_status'
                WHEN compra_id IS NOT NULL AND compra_id NOT IN (SELECT id FROM purchases WHERE outcome = 'loaded')
                THEN 'orphan' ELSE 'loaded' END AS outcome
    FROM pagamento
)
SELECT table_name, outcome, count(*) AS row_count
FROM (SELECT 'usuario' AS table_name, outcome FROM users
      UNION ALL SELECT 'endereco', outcome FROM addresses
      UNION ALL SELECT 'compras', outcome FROM purchases
      UNION ALL SELECT 'pagamento', outcome FROM payments)
GROUP BY ALL
