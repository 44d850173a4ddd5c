-- Reads the raw rows named raw_bank and raw_card.
WITH bank AS (
    SELECT DISTINCT holder_id, txn_date, description, withdrawals, deposits, balance
    FROM {{typed_bank_rows raw_bank}} WHERE txn_date IS NOT NULL)
SELECT holder_id, txn_date, nullif(merchant, '') AS description, amount, 'credit' AS txn_type,
       coalesce(nullif(category, ''), 'Debit_Card') AS category
FROM {{typed_card_rows raw_card}} WHERE txn_date IS NOT NULL
UNION ALL SELECT holder_id, txn_date, description, withdrawals, 'withdraw', 'Debit_Card'
FROM bank WHERE withdrawals <> 0
UNION ALL SELECT holder_id, txn_date, description, deposits, 'deposits', 'Debit_Card'
FROM bank WHERE deposits <> 0
