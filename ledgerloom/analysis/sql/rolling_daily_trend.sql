SELECT *, sum(spend) OVER (w ROWS 6 PRECEDING) AS spend_7d,
       sum(spend) OVER (w ROWS 29 PRECEDING) AS spend_30d,
       sum(income) OVER (w ROWS 29 PRECEDING) AS income_30d
FROM {{totals_on_every_day}} WINDOW w AS (PARTITION BY holder_id ORDER BY txn_date)
