WITH card AS (
    FROM {{ledger_rows ledger_history}} WHERE txn_type = 'credit' AND account_id IS NOT NULL),
calendar AS (
    SELECT account_id, unnest(generate_series(
        min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM card GROUP BY account_id),
months AS (
    SELECT account_id, month_start, sum(if(amount > 0, amount, 0)) AS charges,
           sum(if(amount < 0, -amount, 0)) AS repayments,
           sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY month_start) AS owed
    FROM calendar LEFT JOIN card USING (account_id, month_start) GROUP BY account_id, month_start)
SELECT months.*, CASE WHEN credit_limit > 0 THEN owed::DOUBLE / credit_limit END AS utilization
FROM months LEFT JOIN accounts USING (account_id)
