WITH months AS (
    SELECT holder_id, unnest(generate_series(
        date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM ledger_history GROUP BY holder_id)
SELECT holder_id, month_start, coalesce(sum(spend), 0) AS spend
FROM months LEFT JOIN {{ledger_rows ledger_history}} USING (holder_id, month_start) GROUP BY ALL
