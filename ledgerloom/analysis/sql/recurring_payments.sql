SELECT holder_id, payee, count(*) AS day_count, min(txn_date) AS first_date,
       max(txn_date) AS last_date, list_sort(list(spend))[(count(*) + 1) // 2] AS typical_spend,
       arg_max(spend, txn_date) AS last_spend
FROM {{payment_days}} GROUP BY holder_id, payee
HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)
