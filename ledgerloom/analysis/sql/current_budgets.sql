SELECT holder_id, category, date_trunc('month', budget_month)::DATE AS month_start,
       last(amount ORDER BY set_at, budget_id) AS budget
FROM budgets WHERE category IS NOT NULL GROUP BY ALL HAVING budget IS NOT NULL
