SELECT holder_id,
       (row_number() OVER (PARTITION BY holder_id ORDER BY sum(spend) DESC, payee))::INT AS place,
       payee, sum(spend) AS spend, count(*) AS txn_count, max(txn_date) AS last_date
FROM {{spending_rows}} WHERE payee IS NOT NULL GROUP BY holder_id, payee QUALIFY place <= 10
