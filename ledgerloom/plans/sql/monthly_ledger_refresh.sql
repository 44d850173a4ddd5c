WITH raw_bank AS (FROM bank_rows),
raw_card AS (SELECT DISTINCT * FROM card_rows
             SEMI JOIN {{merge_card_pulls}} USING (pull_id, row_no)),
fresh AS (
    SELECT * REPLACE (coalesce(description, 'No Transaction') AS description,
                      coalesce(amount, 0) AS amount)
    FROM {{stacked_entries}}),
merged AS (
    SELECT *, 'new' AS origin FROM fresh
    UNION ALL
    SELECT holder_id, txn_date, description, amount, txn_type, category, 'stored'
    FROM ledger_history ANTI JOIN fresh USING (holder_id, txn_date)
    WHERE NOT (amount = 0 AND coalesce(txn_type, 'None') = 'None'))
SELECT * FROM merged
UNION ALL
SELECT holder_id, txn_date, 'No Transaction', 0, 'None', 'None', 'filler'
FROM {{holder_days merged}} ANTI JOIN merged USING (holder_id, txn_date)
