SELECT * REPLACE (shown AS balance) FROM {{typed_bank_rows bank_rows}}
WHERE txn_date IS NOT NULL AND shown IS NOT NULL
