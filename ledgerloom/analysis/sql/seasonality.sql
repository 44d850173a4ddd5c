WITH days AS (
    SELECT *, avg(spend) OVER (PARTITION BY holder_id) AS daily_spend FROM {{totals_on_every_day}})
SELECT holder_id, period_kind, period_no::INT AS period_no, count(*) AS day_count,
       avg(spend)::DOUBLE AS mean_spend, avg(income)::DOUBLE AS mean_income,
       avg(spend)::DOUBLE / nullif(any_value(daily_spend), 0) AS spend_index
FROM (SELECT *, 'month' AS period_kind, month(txn_date) AS period_no FROM days
      UNION ALL SELECT *, 'weekday', dayofweek(txn_date) FROM days)
GROUP BY holder_id, period_kind, period_no
