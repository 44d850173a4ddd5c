SELECT holder_id, category, month_start, sum(spend) AS spend FROM {{spending_rows}} GROUP BY ALL
