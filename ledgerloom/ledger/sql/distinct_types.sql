SELECT txn_type, count(*) AS row_count,
       coalesce(txn_type IN ('withdraw', 'deposits', 'credit', 'None'), false) AS known
FROM ledger_history GROUP BY txn_type
