WITH months AS (
    SELECT category, month_start, sum(spend) AS spend, count(DISTINCT holder_id) AS spenders,
           sum(spend)::DOUBLE / count(DISTINCT holder_id) AS spend_per_holder
    FROM {{spending_rows}} GROUP BY ALL)
SELECT m.*, p.spend_per_holder AS year_before, m.spend_per_holder / p.spend_per_holder AS growth
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.month_start + INTERVAL 1 YEAR = m.month_start
