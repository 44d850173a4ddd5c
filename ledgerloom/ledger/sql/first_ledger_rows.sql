SELECT holder_id,
       (row_number() OVER (PARTITION BY holder_id ORDER BY txn_date, entry_id))::INT AS place,
       entry_id, txn_date, description, amount, txn_type, category
FROM ledger_history QUALIFY place <= 5
