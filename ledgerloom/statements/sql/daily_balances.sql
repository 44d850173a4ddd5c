WITH closings AS (
    SELECT account_id, txn_date AS as_of,
           first(balance ORDER BY pulled_at DESC, pull_id DESC, row_no) AS balance
    FROM {{balance_rows}} GROUP BY ALL),
calendar AS (
    SELECT account_id,
           unnest(generate_series(min(as_of), max(as_of), INTERVAL 1 DAY))::DATE AS balance_date
    FROM closings GROUP BY account_id)
SELECT d.account_id, balance_date, balance, as_of,
       balance_date - coalesce(max(balance_date) FILTER (balance >= 0) OVER w,
                               min(balance_date) OVER w - 1) AS overdrawn_days
FROM calendar d ASOF JOIN closings c ON d.account_id = c.account_id AND balance_date >= as_of
WINDOW w AS (PARTITION BY d.account_id ORDER BY balance_date)
