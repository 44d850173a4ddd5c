WITH weeks AS (
    SELECT holder_id, date_trunc('week', txn_date)::DATE AS week_start, sum(income) AS total_income,
           -sum(spend) AS total_spending, sum(signed) AS net_cash_flow
    FROM {{ledger_rows ledger_history}} GROUP BY ALL)
SELECT w.*,
       sum(w.net_cash_flow) OVER (PARTITION BY w.holder_id ORDER BY w.week_start) AS running_net,
       w.total_spending - p.total_spending AS spending_change
FROM weeks w LEFT JOIN weeks p ON p.holder_id = w.holder_id AND p.week_start = w.week_start - 7
