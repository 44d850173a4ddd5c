SELECT category, window_start, count(*) AS txn_count, sum(spend) AS spend, max(spend) AS max_spend
FROM (SELECT *, txn_date - unnest(range(28))::INT AS window_start FROM {{spending_rows}})
WHERE isodow(window_start) = 1 GROUP BY ALL
