SELECT holder_id, txn_date, coalesce(sum(spend), 0) AS spend, coalesce(sum(income), 0) AS income
FROM {{holder_days ledger_history}}
LEFT JOIN {{ledger_rows ledger_history}} USING (holder_id, txn_date) GROUP BY ALL
