SELECT holder_id, month_start, (row_number() OVER (w ORDER BY spend DESC, category))::INT AS place,
       category, spend, spend::DOUBLE / sum(spend) OVER w AS share
FROM {{monthly_category_spend}} WINDOW w AS (PARTITION BY holder_id, month_start)
QUALIFY place <= 3
