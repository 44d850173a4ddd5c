SELECT *, spend - previous_spend AS spend_change,
       (spend - previous_spend)::DOUBLE / nullif(previous_spend, 0) AS change_ratio
FROM (SELECT *, lag(spend) OVER (PARTITION BY holder_id ORDER BY month_start) AS previous_spend
      FROM {{spend_in_every_month}})
