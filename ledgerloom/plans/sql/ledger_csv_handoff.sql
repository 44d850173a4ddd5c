SELECT entry_id, holder_id, account_id, txn_date, description, amount, txn_type, category,
       signed AS processed_amount
FROM {{ledger_rows ledger_history}}
