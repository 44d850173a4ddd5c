WITH whole AS (
    SELECT *, datediff('month', min(month_start) OVER w, month_start) - 1 AS number
    FROM {{spend_in_every_month}} WINDOW w AS (PARTITION BY holder_id)
    QUALIFY number >= 0 AND month_start < max(month_start) OVER w)
SELECT holder_id, count(*) AS month_count, avg(spend)::DOUBLE AS mean_spend,
       regr_slope(spend, number) AS slope, regr_intercept(spend, number) AS intercept,
       CASE WHEN count(DISTINCT spend) > 1 THEN regr_r2(spend, number) END AS r_squared
FROM whole GROUP BY holder_id HAVING count(*) >= 3
