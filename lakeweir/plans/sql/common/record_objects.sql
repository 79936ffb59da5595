-- Every record, with its value as JSON if that is an object.
SELECT *, CASE WHEN try(json_type(decode(record_value))) = 'OBJECT' THEN decode(record_value)::JSON END AS value
FROM topic_records
