SELECT * REPLACE (coalesce(category, 'Debit_Card') AS category),
       nullif(trim(lower(split_part(description, '#', 1)), ' '), '') AS payee
FROM {{ledger_rows ledger_history}} WHERE spend > 0
