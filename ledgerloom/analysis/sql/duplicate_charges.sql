SELECT min(entry_id) AS first_entry_id, holder_id, account_id, txn_date, txn_type, description,
       spend, count(*) AS copies, sum(spend) - min(spend) AS excess
FROM {{spending_rows}} GROUP BY ALL HAVING count(*) > 1
