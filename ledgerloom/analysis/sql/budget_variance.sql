WITH current AS {{current_budgets}},
compared AS (
    SELECT holder_id, month_start, category, budget, coalesce(spend, 0) AS spend
    FROM current FULL JOIN {{monthly_category_spend}} USING (holder_id, category, month_start))
SELECT *, spend - budget AS variance,
       CASE WHEN budget IS NULL THEN 'unbudgeted' WHEN spend > budget THEN 'over'
            ELSE 'within' END AS status
FROM compared SEMI JOIN current USING (holder_id, month_start)
