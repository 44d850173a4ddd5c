SELECT *, card_spend::DOUBLE / nullif(total_spend, 0) AS credit_ratio,
       (sum(card_spend) OVER w)::DOUBLE / nullif(sum(total_spend) OVER w, 0) AS ratio_to_date
FROM (SELECT holder_id, month_start, sum(if(txn_type = 'credit', spend, 0)) AS card_spend,
             sum(spend) AS total_spend
      FROM {{ledger_rows ledger_history}} GROUP BY ALL)
WINDOW w AS (PARTITION BY holder_id ORDER BY month_start)
