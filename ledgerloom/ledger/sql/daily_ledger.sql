WITH entries AS {{stacked_entries}}
SELECT holder_id, txn_date, coalesce(description, 'No Transaction') AS description,
       coalesce(amount, 0) AS amount, coalesce(txn_type, 'None') AS txn_type,
       coalesce(category, 'None') AS category
FROM {{holder_days entries}} LEFT JOIN entries USING (holder_id, txn_date)
