SELECT * FROM {{missing_values bank_rows}}
UNION ALL SELECT * FROM {{missing_values card_rows}}
UNION ALL SELECT * FROM {{missing_values ledger_history}}
