WITH RECURSIVE passes(holder_id, txn_type, number, spends, all_count) AS (
    SELECT holder_id, txn_type, 0, list(spend), count(*)
    FROM {{spending_rows}} GROUP BY holder_id, txn_type
    UNION ALL
    SELECT holder_id, txn_type, number + 1, [s FOR s IN spends IF s <= cut], all_count
    FROM (SELECT *, round(list_avg(spends) + 3 * list_stddev_samp(spends), 9) AS cut FROM passes)
    WHERE number < 10 AND list_max(spends) > cut)
SELECT holder_id, txn_type, number AS rounds, len(spends) AS kept_count,
       all_count - len(spends) AS removed_count, list_avg(spends)::DOUBLE AS baseline_mean,
       list_max(spends) AS largest_kept
FROM passes QUALIFY number = max(number) OVER (PARTITION BY holder_id, txn_type)
