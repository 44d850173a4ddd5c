SELECT account_id, holder_id, folder, safe_name,
       count(safe_name) OVER (PARTITION BY holder_id, folder, safe_name) > 1 AS name_clash,
       coalesce(row_count, 0) AS row_count
FROM (SELECT *, if(account_type = 'credit', 'credit', 'banking') AS folder,
             regexp_replace(account_name, '[^A-Za-z0-9]', '_', 'g') AS safe_name FROM accounts)
LEFT JOIN (SELECT account_id, count(DISTINCT (statement, pull_id, row_no)) AS row_count
           FROM {{pooled_rows}} GROUP BY account_id) USING (account_id)
