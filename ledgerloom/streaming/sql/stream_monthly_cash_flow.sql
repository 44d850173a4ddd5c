SELECT * EXCLUDE (real_transaction_count) FROM {{monthly_cash_flow}}
