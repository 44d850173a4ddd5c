-- The entries that statement rows give, each with its account.
WITH bank AS (
    SELECT holder_id, txn_date, withdrawals, deposits, min(account_id) AS account_id
    FROM {{typed_bank_rows bank_rows}} WHERE txn_date IS NOT NULL
    GROUP BY holder_id, txn_date, description, withdrawals, deposits, balance)
SELECT holder_id, account_id, txn_date, coalesce(amount, 0) AS amount, 'credit' AS txn_type,
       coalesce(nullif(category, ''), 'Debit_Card') AS category
FROM {{merge_card_pulls}}
UNION ALL SELECT holder_id, account_id, txn_date, withdrawals, 'withdraw', 'Debit_Card'
FROM bank WHERE withdrawals <> 0
UNION ALL SELECT holder_id, account_id, txn_date, deposits, 'deposits', 'Debit_Card'
FROM bank WHERE deposits <> 0
