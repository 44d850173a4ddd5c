WITH moved AS (
    SELECT withdraw_id FROM {{own_transfers}}
    UNION SELECT withdraw_id FROM {{card_payment_matches}} WHERE withdraw_id IS NOT NULL),
totals AS (
    SELECT holder_id, category, sum(spend) AS spend,
           sum(if(entry_id IN (FROM moved), spend, 0)) AS moved,
           sum(if(entry_id IN (SELECT charge_id FROM {{refund_matches}}), spend, 0)) AS refunded
    FROM {{spending_rows}} GROUP BY holder_id, category)
SELECT *, spend - moved - refunded AS net_spend FROM totals
