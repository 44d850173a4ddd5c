SELECT holder_id, payee, txn_date, sum(spend) AS spend,
       txn_date - lag(txn_date) OVER (PARTITION BY holder_id, payee ORDER BY txn_date) AS gap
FROM {{spending_rows}} WHERE payee IS NOT NULL GROUP BY holder_id, payee, txn_date
