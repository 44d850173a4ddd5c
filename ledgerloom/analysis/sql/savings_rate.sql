WITH months AS (
    SELECT holder_id, month_start, sum(income) AS income, sum(spend) AS spend,
           sum(signed) AS savings
    FROM {{ledger_rows ledger_history}} GROUP BY ALL)
SELECT *, savings::DOUBLE / nullif(income, 0) AS savings_rate,
       (sum(savings) OVER w)::DOUBLE / nullif(sum(income) OVER w, 0) AS rate_3m
FROM months
WINDOW w AS (PARTITION BY holder_id ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
