-- uses: log_rows
SELECT lsn, row_id AS purchase_id, commit_ts, new_compras.usuario_id,
       CASE WHEN regexp_full_match(new_compras.valor, ' *-?[0-9]{1,12}([.,][0-9]{1,2})? *')
            THEN replace(new_compras.valor, ',', '.')::DECIMAL(18, 2) END AS amount,
       nome, sobrenome, email, id IS NOT NULL AS user_found
FROM log_rows LEFT JOIN usuario ON id = new_compras.usuario_id
WHERE op = 'c' AND source_table = 'compras.compras'
