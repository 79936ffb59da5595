-- uses: changes
WITH shapes AS (
    SELECT topic, ts_ms, json_keys(image) AS members, declared
    FROM changes JOIN (SELECT topic, list(name) AS declared FROM table_columns GROUP BY topic) USING (topic)
    WHERE op <> 'd'
), fields AS (
    SELECT *, unnest(list_distinct(members || declared)) AS field_name FROM shapes
)
SELECT topic, field_name, CASE WHEN field_name IN members THEN 'undeclared' ELSE 'missing' END AS drift,
       count(*) AS changes, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM fields
WHERE (field_name IN members) <> (field_name IN declared)
GROUP BY ALL
