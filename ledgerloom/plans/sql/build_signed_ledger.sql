WITH raw_bank AS (FROM bank_rows), raw_card AS (SELECT DISTINCT * FROM card_rows),
ledger AS {{daily_ledger}}
SELECT holder_id, txn_date, description, amount, txn_type, category, signed AS processed_amount
FROM {{ledger_rows ledger}}
