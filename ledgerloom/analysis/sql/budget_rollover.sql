WITH RECURSIVE months AS MATERIALIZED (
    SELECT holder_id, category, month_start, budget, coalesce(spend, 0) AS spend
    FROM {{current_budgets}}
    LEFT JOIN {{monthly_category_spend}} USING (holder_id, category, month_start)),
carried AS (
    SELECT m.*, 0::DECIMAL(38, 2) AS carry_in FROM months m
    ANTI JOIN months p ON p.holder_id = m.holder_id AND p.category = m.category
                      AND p.month_start + INTERVAL 1 MONTH = m.month_start
    UNION ALL
    SELECT m.*, greatest(p.carry_in + p.budget - p.spend, 0) FROM months m
    JOIN carried p ON p.holder_id = m.holder_id AND p.category = m.category
                  AND p.month_start + INTERVAL 1 MONTH = m.month_start)
SELECT *, greatest(carry_in + budget - spend, 0) AS carry_out,
       greatest(spend - budget - carry_in, 0) AS shortfall
FROM carried
