SELECT DISTINCT pull_id, row_no, holder_id, account_id, institution, txn_date, description,
       withdrawals, deposits, balance
FROM {{typed_bank_rows bank_rows}}
