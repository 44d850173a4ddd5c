SELECT *, count(*) OVER w AS peer_count, median(spend::DOUBLE) OVER w AS peer_median,
       (rank() OVER (w ORDER BY spend) - 1) / count(*) OVER w AS share_below
FROM {{monthly_category_spend}} WINDOW w AS (PARTITION BY category, month_start)
