SELECT holder_id, txn_date, description, withdrawals, deposits, balance, count(*) AS copies,
       min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM {{typed_bank_rows (SELECT DISTINCT * FROM bank_rows)}}
WHERE txn_date IS NOT NULL GROUP BY ALL
