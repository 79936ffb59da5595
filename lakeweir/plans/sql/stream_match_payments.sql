-- uses: log_rows
SELECT bought.lsn AS purchase_lsn, paid.lsn AS payment_lsn, bought.row_id AS purchase_id, paid.row_id AS payment_id,
       paid.new_pagamento.status, epoch_us(paid.commit_ts) - epoch_us(bought.commit_ts) AS wait_micros
FROM (FROM log_rows WHERE op = 'c' AND source_table = 'compras.compras') AS bought
LEFT JOIN (FROM log_rows WHERE op = 'c' AND source_table = 'compras.pagamento') AS paid
    ON paid.new_pagamento.compra_id = bought.row_id
   AND paid.commit_ts BETWEEN bought.commit_ts AND bought.commit_ts + INTERVAL 24 HOUR
