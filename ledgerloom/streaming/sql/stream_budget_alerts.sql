SELECT holder_id, category, month_start, budget, sum(spend) AS spend,
       min(txn_date) FILTER (so_far > budget) AS crossed_on
FROM (SELECT *, sum(spend) OVER (PARTITION BY holder_id, category, month_start ORDER BY txn_date)
                AS so_far
      FROM {{spending_rows}})
JOIN {{current_budgets}} USING (holder_id, category, month_start)
GROUP BY holder_id, category, month_start, budget HAVING crossed_on IS NOT NULL
