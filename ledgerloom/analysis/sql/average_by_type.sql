SELECT holder_id, txn_type, count(*) AS txn_count, avg(abs(amount))::DOUBLE AS mean_size,
       median(abs(amount)::DOUBLE) AS median_size, stddev_samp(abs(amount)) AS stddev_size,
       max(abs(amount)) AS max_size
FROM {{ledger_rows ledger_history}} WHERE is_real GROUP BY ALL
