WITH files AS (
    SELECT pull_id, account_id, a.holder_id, a.institution,
           CASE WHEN a.holder_id IS NULL THEN NULL WHEN account_type = 'credit' THEN 'credit'
                ELSE 'banking' END AS kind,
           CASE WHEN kind IS NULL THEN 'unmapped' WHEN header = [] THEN 'empty'
                WHEN list_has(header, 'Date') AND list_has_any(
                    header, if(kind = 'credit', ['Amount'], ['Withdrawals', 'Deposits']))
                THEN 'loaded' ELSE 'wrong_columns' END AS status,
           len(records) AS record_count, pulled_at
    FROM {{split_files}} LEFT JOIN accounts a USING (account_id)),
intact AS (
    SELECT r.* EXCLUDE (holder_id, institution), f.holder_id, f.institution, kind, pulled_at
    FROM {{load_statement_files}} r JOIN files f USING (pull_id)
    WHERE status = 'loaded' AND NOT corrupt),
accepted AS (
    SELECT *, {{read_money amount}} AS charge, kind = 'banking' AND 1 < row_number() OVER (
        PARTITION BY kind, holder_id, txn_date, description, withdrawals, deposits, balance
        ORDER BY pulled_at, pull_id, row_no) AS is_copy,
           kind = 'banking' AND NOT is_copy AS is_movement
    FROM {{typed_bank_rows intact}} WHERE txn_date IS NOT NULL),
sums AS (
    SELECT pull_id, count(*) AS records, count(*) FILTER (is_copy) AS copies,
           count(*) FILTER (kind = 'credit') + count(*) FILTER (is_movement AND withdrawals <> 0)
               + count(*) FILTER (is_movement AND deposits <> 0) AS entries,
           sum(abs(deposits)) FILTER (is_movement) AS income,
           sum(CASE WHEN is_movement THEN abs(withdrawals)
                    WHEN kind = 'credit' AND charge > 0 THEN charge END) AS spend
    FROM accepted GROUP BY pull_id)
SELECT files.* EXCLUDE (pulled_at), record_count - coalesce(records, 0) AS rejected_count,
       coalesce(copies, 0) AS duplicate_count, coalesce(entries, 0) AS ledger_rows,
       coalesce(income, 0) AS total_income, -coalesce(spend, 0) AS total_spending
FROM files LEFT JOIN sums USING (pull_id)
