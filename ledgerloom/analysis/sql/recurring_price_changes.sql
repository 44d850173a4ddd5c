SELECT holder_id, payee, txn_date AS changed_on, lag(spend) OVER w AS old_spend, spend AS new_spend,
       (spend - old_spend)::DOUBLE / old_spend AS change_ratio
FROM {{payment_days}} SEMI JOIN {{recurring_payments}} USING (holder_id, payee)
WINDOW w AS (PARTITION BY holder_id, payee ORDER BY txn_date)
QUALIFY old_spend = lag(spend, 2) OVER w AND spend <> old_spend
    AND lead(spend) OVER w = spend
