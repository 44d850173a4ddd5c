WITH checked AS (
    SELECT *, EXISTS (SELECT 1 FROM accounts a
                      WHERE a.account_id = l.account_id
                        AND a.holder_id = l.holder_id) AS registered,
           row_number() OVER (PARTITION BY holder_id, account_id, txn_date, description, amount,
                                           txn_type, category ORDER BY entry_id) AS copy_no
    FROM {{ledger_rows ledger_history}} l),
counts AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (NOT is_real
                            AND NOT (amount = 0 AND coalesce(txn_type, 'None') = 'None'))
               AS unknown_type,
           count(*) FILTER (is_real AND coalesce(trim(description, ' '), '') = '')
               AS missing_description,
           count(*) FILTER (is_real AND coalesce(category, '') = '') AS missing_category,
           count(*) FILTER (txn_type IN ('withdraw', 'deposits') AND amount < 0)
               AS negative_bank_amount,
           count(*) FILTER (is_real AND NOT registered) AS unknown_account,
           count(*) FILTER (copy_no > 1) AS repeated_row
    FROM checked)
SELECT check_name, failed_rows, 100 * failed_rows / nullif(all_rows, 0) AS pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME check_name VALUE failed_rows)
