WITH latest AS (
    FROM {{balance_rows}}, {{last_pull_day}} WHERE txn_date <= today
    QUALIFY row_number() OVER (PARTITION BY holder_id, account_id
                               ORDER BY txn_date DESC, pulled_at DESC, pull_id DESC, row_no) = 1),
balances AS (
    SELECT holder_id, today AS as_of, sum(balance) AS total_balance,
           min(txn_date) AS oldest_balance_date
    FROM latest GROUP BY ALL),
starts AS (SELECT holder_id, min(txn_date) AS first_day FROM {{pooled_rows}} GROUP BY ALL),
fresh AS (FROM {{fresh_entries}}, {{last_pull_day}} WHERE txn_date BETWEEN today - 89 AND today),
spent AS (SELECT holder_id, sum(spend) AS spend FROM {{ledger_rows fresh}} GROUP BY ALL)
SELECT balances.*, least(as_of - first_day + 1, 90) AS day_count, coalesce(spend, 0) AS recent_spend,
       recent_spend::DOUBLE / day_count AS daily_spend,
       CASE WHEN total_balance <= 0 THEN 0
            WHEN recent_spend > 0 THEN total_balance / daily_spend END AS runway_days
FROM balances JOIN starts USING (holder_id) LEFT JOIN spent USING (holder_id)
