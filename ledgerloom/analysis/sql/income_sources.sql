WITH days AS (
    SELECT holder_id, trim(lower(split_part(description, '#', 1)), ' ') AS payer, txn_date,
           sum(income) AS income
    FROM {{ledger_rows ledger_history}}
    WHERE income > 0 AND entry_id NOT IN (SELECT deposit_id FROM {{own_transfers}}) GROUP BY ALL),
gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY holder_id, payer ORDER BY txn_date) AS gap
    FROM days WHERE payer <> '')
SELECT holder_id, payer, count(*) AS day_count, sum(income) AS income, min(txn_date) AS first_date,
       max(txn_date) AS last_date,
       CASE WHEN count(*) < 4 THEN 'irregular'
            WHEN avg((gap BETWEEN 6 AND 8)::INT) >= 0.75 THEN 'weekly'
            WHEN avg((gap BETWEEN 13 AND 16)::INT) >= 0.75 THEN 'biweekly'
            WHEN avg((gap BETWEEN 26 AND 35)::INT) >= 0.75 THEN 'monthly'
            ELSE 'irregular' END AS cadence
FROM gaps GROUP BY holder_id, payer
