WITH numbered AS (
    SELECT *, abs(amount) AS size,
           row_number() OVER (PARTITION BY holder_id, txn_date, abs(amount), txn_type
                              ORDER BY entry_id) AS place
    FROM ledger_history WHERE amount <> 0 AND account_id IS NOT NULL)
SELECT w.entry_id AS withdraw_id, d.entry_id AS deposit_id, holder_id, txn_date, size AS amount,
       w.account_id AS from_account, d.account_id AS to_account
FROM numbered w JOIN numbered d USING (holder_id, txn_date, size, place)
WHERE w.txn_type = 'withdraw' AND d.txn_type = 'deposits' AND w.account_id <> d.account_id
