SELECT * FROM {{cash_flow_by_month ledger_history}}
