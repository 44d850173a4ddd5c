WITH pulls AS (
    SELECT statement, pull_id, account_id, count(DISTINCT row_no) AS row_count,
           first(txn_date ORDER BY row_no) AS first_date,
           last(txn_date ORDER BY row_no) AS last_date
    FROM {{pooled_rows}} GROUP BY ALL)
SELECT pulls.*, replace(account_name, ' ', '_') || strftime(first_date, '_%Y%m%d')
                || strftime(last_date, '_to_%Y%m%d.csv') AS label
FROM pulls LEFT JOIN accounts USING (account_id)
