-- uses: daily_user_changes
SELECT * FROM lake_usuarios WHERE make_date(year, month, day) NOT BETWEEN DATE '2024-02-08' AND DATE '2024-02-14'
UNION ALL
SELECT * FROM daily_user_changes WHERE make_date(year, month, day) BETWEEN DATE '2024-02-08' AND DATE '2024-02-14'
