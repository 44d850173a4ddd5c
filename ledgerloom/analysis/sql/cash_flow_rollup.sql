SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN year IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       year, quarter, month, count(*) AS txn_count, count(DISTINCT holder_id) AS holder_count,
       coalesce(sum(income), 0) AS total_income, coalesce(-sum(spend), 0) AS total_spending,
       coalesce(sum(signed), 0) AS net_cash_flow
FROM (SELECT *, year(txn_date)::INT AS year, quarter(txn_date)::INT AS quarter,
             month(txn_date)::INT AS month
      FROM {{ledger_rows ledger_history}} WHERE is_real)
GROUP BY ROLLUP (year, quarter, month)
