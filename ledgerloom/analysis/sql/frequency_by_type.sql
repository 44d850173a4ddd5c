WITH days AS (
    SELECT holder_id, txn_type, month_start, count(*) AS entries,
           txn_date - lag(txn_date) OVER (PARTITION BY holder_id, txn_type ORDER BY txn_date) AS gap
    FROM {{ledger_rows ledger_history}} WHERE is_real
    GROUP BY holder_id, txn_type, month_start, txn_date)
SELECT holder_id, txn_type, month_start, sum(entries)::BIGINT AS txn_count, count(*) AS active_days,
       sum(entries) / sum(sum(entries)) OVER (PARTITION BY holder_id, month_start) AS share,
       avg(gap) AS mean_gap_days
FROM days GROUP BY holder_id, txn_type, month_start
