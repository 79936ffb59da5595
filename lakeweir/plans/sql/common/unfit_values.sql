SELECT line_id, column_name,
       CASE WHEN column_name = 'idade' THEN
                CASE WHEN NOT regexp_full_match(bad_value, ' *[+-]?[0-9]+ *') THEN 'not_integer'
                     WHEN try_cast(bad_value AS INTEGER) IS NULL THEN 'out_of_range' END
            WHEN column_name IN ('created_at', 'updated_at') THEN
                CASE WHEN NOT regexp_full_match(bad_value,
                                                '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
                          OR bad_value LIKE '0000%' OR try_cast(bad_value AS TIMESTAMP) IS NULL
                     THEN 'not_timestamp' END
            WHEN length(bad_value) > 255 THEN 'too_long' END AS problem,
       bad_value, length(bad_value)::INTEGER AS value_length
FROM usuario_loads UNPIVOT (bad_value FOR column_name IN (id, nome, sobrenome, idade, telefone, email, created_at,
                                                          updated_at))
WHERE problem IS NOT NULL
