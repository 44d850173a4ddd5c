SELECT entry_id, holder_id, txn_date, txn_type, amount,
       (avg(abs(amount)) OVER w)::DOUBLE AS mean_size,
       (abs(amount) - mean_size) / nullif(stddev_samp(abs(amount)) OVER w, 0) AS z_score
FROM {{ledger_rows ledger_history}} WHERE signed <> 0
WINDOW w AS (PARTITION BY holder_id, txn_type) QUALIFY round(z_score, 10) > 3
