SELECT account_id, txn_date AS as_of, balance, pull_id, min(balance) OVER w AS lowest_balance
FROM {{balance_rows}} WINDOW w AS (PARTITION BY account_id)
QUALIFY row_number() OVER (w ORDER BY txn_date DESC, pulled_at DESC, pull_id DESC, row_no) = 1
