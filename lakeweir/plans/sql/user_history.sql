-- uses: user_versions
WITH turns AS (
    SELECT * FROM (SELECT *, {'a': nome, 'b': sobrenome, 'c': idade, 'd': telefone, 'e': email} AS details
                   FROM user_versions)
    WINDOW in_order AS (PARTITION BY id ORDER BY version_no)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER in_order = 'd' OR lag(details) OVER in_order IS DISTINCT FROM details
)
SELECT id, count(*) FILTER (op <> 'd') OVER in_order AS period_no, nome, sobrenome, idade, telefone, email,
       ts_ms AS valid_from_ms, lead(ts_ms) OVER in_order AS valid_to_ms, valid_to_ms IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY version_no)
QUALIFY op <> 'd'
