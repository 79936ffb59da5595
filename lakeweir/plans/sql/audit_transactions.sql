-- uses: valid_records
SELECT transaction_id, count(DISTINCT total_order) AS events, max(total_order) - events AS missing_events,
       count(DISTINCT topic) AS topics, min(record_ts) AS first_arrival, max(record_ts) AS last_arrival
FROM (SELECT *, payload ->> '$.transaction.id' AS transaction_id,
             (payload ->> '$.transaction.total_order')::BIGINT AS total_order
      FROM valid_records)
WHERE transaction_id IS NOT NULL AND total_order >= 1
GROUP BY transaction_id
