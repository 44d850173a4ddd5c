SELECT holder_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
       last_date - first_date + 1 AS calendar_days,
       calendar_days - count(DISTINCT txn_date) AS missing_days,
       greatest(max(next_date - txn_date - 1), 0) AS longest_gap
FROM (SELECT *, lead(txn_date) OVER (PARTITION BY holder_id ORDER BY txn_date) AS next_date
      FROM ledger_history)
GROUP BY holder_id
