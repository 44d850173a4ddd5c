WITH balances AS {{balance_rows}},
months AS (
    SELECT holder_id, last_day(unnest(generate_series(
        date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH))) AS month_end
    FROM balances GROUP BY holder_id),
per_account AS (
    SELECT holder_id, month_end, account_id,
           first(balance ORDER BY txn_date DESC, pulled_at DESC, pull_id DESC, row_no) AS balance
    FROM months JOIN balances USING (holder_id) WHERE txn_date <= month_end GROUP BY ALL)
SELECT holder_id, month_end, sum(balance) AS total_balance, count(*) AS account_count,
       count(*) FILTER (balance < 0) AS overdrawn_count
FROM per_account GROUP BY ALL
