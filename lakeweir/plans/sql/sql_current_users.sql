-- uses: last_lake_rows
SELECT id, nome, sobrenome, idade, telefone, email,
       CASE WHEN COLUMNS('ted_at') BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamp(COLUMNS('ted_at')) END,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS captured_at, stored_rows
FROM last_lake_rows
WHERE op <> 'd'
