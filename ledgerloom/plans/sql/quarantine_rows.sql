SELECT DISTINCT statement, pull_id, row_no, account_id,
       if(txn_date IS NULL, 'date', 'amount') AS reason,
       if(txn_date IS NULL, 'date_text', bad_money) AS column_name,
       CASE column_name WHEN 'date_text' THEN date_text WHEN 'withdrawals' THEN withdrawals
                        WHEN 'deposits' THEN deposits WHEN 'balance' THEN balance
                        ELSE amount END AS bad_text
FROM {{checked_rows}} WHERE txn_date IS NULL OR bad_money IS NOT NULL
