WITH active AS (
    SELECT DISTINCT account_id, txn_date FROM {{pooled_rows}} WHERE txn_date IS NOT NULL),
calendar AS (
    SELECT account_id,
           unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS gap_date
    FROM active GROUP BY account_id)
SELECT account_id, gap_date, max(txn_date) FILTER (txn_date < gap_date) AS previous_active,
       min(txn_date) FILTER (txn_date > gap_date) AS next_active
FROM calendar JOIN active USING (account_id)
GROUP BY account_id, gap_date HAVING NOT bool_or(txn_date = gap_date)
