SELECT holder_id, year(txn_date)::INT AS year, month(txn_date)::INT AS month,
       count(*) AS transaction_count, count(*) FILTER (is_real) AS real_transaction_count,
       sum(income) AS total_income, -sum(spend) AS total_spending, sum(signed) AS net_cash_flow
FROM {{ledger_rows $1}} GROUP BY ALL
