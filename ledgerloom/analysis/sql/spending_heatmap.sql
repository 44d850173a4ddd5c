SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month,
       sum(if(isodow(txn_date) = 1, spend, 0)) AS mon,
       sum(if(isodow(txn_date) = 2, spend, 0)) AS tue,
       sum(if(isodow(txn_date) = 3, spend, 0)) AS wed,
       sum(if(isodow(txn_date) = 4, spend, 0)) AS thu,
       sum(if(isodow(txn_date) = 5, spend, 0)) AS fri,
       sum(if(isodow(txn_date) = 6, spend, 0)) AS sat,
       sum(if(isodow(txn_date) = 7, spend, 0)) AS sun, sum(spend) AS total_spend
FROM {{ledger_rows ledger_history}} GROUP BY ALL
