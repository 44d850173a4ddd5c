WITH raw_bank AS (FROM {{load_statement_files}} WHERE NOT corrupt AND institution <> 'card')
SELECT DISTINCT holder_id, txn_date, description, withdrawals, deposits, balance
FROM {{typed_bank_rows raw_bank}} WHERE txn_date IS NOT NULL
