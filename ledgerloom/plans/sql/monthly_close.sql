WITH fresh AS (SELECT *, row_number() OVER (ORDER BY account_id) AS entry_id FROM {{fresh_entries}}),
kept AS (
    SELECT holder_id, account_id, txn_date, amount, txn_type, category, entry_id
    FROM main.ledger_history ANTI JOIN fresh USING (holder_id, txn_date)
    WHERE NOT (amount = 0 AND coalesce(txn_type, 'None') = 'None')),
-- From here on, the statements of the analyses read the refreshed ledger.
ledger_history AS MATERIALIZED (SELECT *, '' AS description FROM (FROM fresh UNION ALL FROM kept)),
months AS (
    SELECT DISTINCT holder_id, date_trunc('month', txn_date)::DATE AS month_start
    FROM {{holder_days ledger_history}}),
flows AS (SELECT *, make_date(year, month, 1) AS month_start FROM {{monthly_cash_flow}}),
moved AS (
    SELECT holder_id, date_trunc('month', txn_date)::DATE AS month_start, sum(amount) AS amount
    FROM {{own_transfers}} GROUP BY ALL),
passed AS (
    SELECT holder_id, month_start, count(*) AS categories, sum(variance) AS excess
    FROM {{budget_variance}} WHERE status = 'over' GROUP BY ALL),
cards AS (
    SELECT holder_id, month_start, max(utilization) AS max_utilization
    FROM {{credit_utilization}} JOIN accounts USING (account_id) GROUP BY ALL)
SELECT holder_id, month_start, coalesce(total_income, 0) AS total_income,
       coalesce(total_spending, 0) AS total_spending, coalesce(amount, 0) AS transfer_total,
       coalesce(categories, 0) AS over_count, coalesce(excess, 0) AS over_total, max_utilization
FROM months LEFT JOIN flows USING (holder_id, month_start)
LEFT JOIN moved USING (holder_id, month_start) LEFT JOIN passed USING (holder_id, month_start)
LEFT JOIN cards USING (holder_id, month_start)
