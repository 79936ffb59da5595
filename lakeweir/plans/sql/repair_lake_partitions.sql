SELECT * EXCLUDE (stored, utc)
         REPLACE (ts_ms / 1000 AS ts_unix, year(utc)::INTEGER AS year, month(utc)::INTEGER AS month,
                  day(utc)::INTEGER AS day),
       stored <> utc AS moved
FROM (SELECT *, make_date(year, month, day) AS stored, epoch_ms(ts_ms)::DATE AS utc FROM lake_usuarios)
QUALIFY row_number() OVER (PARTITION BY id, utc ORDER BY ts_ms DESC, stored DESC) = 1
