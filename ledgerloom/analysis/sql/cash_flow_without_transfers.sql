WITH internal AS (
    SELECT unnest([withdraw_id, deposit_id]) AS entry_id FROM {{own_transfers}}
    UNION SELECT withdraw_id FROM {{card_payment_matches}} WHERE withdraw_id IS NOT NULL),
marked AS (SELECT *, entry_id IN (FROM internal) AS is_internal FROM {{ledger_rows ledger_history}})
SELECT holder_id, year(txn_date)::INT AS year, month(txn_date)::INT AS month,
       count(*) FILTER (is_internal) AS internal_count,
       sum(if(is_internal, 0, income)) AS total_income,
       -sum(if(is_internal, 0, spend)) AS total_spending,
       sum(if(is_internal, 0, signed)) AS net_cash_flow
FROM marked GROUP BY ALL
