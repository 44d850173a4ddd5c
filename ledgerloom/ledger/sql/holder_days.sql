SELECT holder_id,
       unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date
FROM $1 GROUP BY holder_id
