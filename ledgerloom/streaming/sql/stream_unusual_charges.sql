WITH thresholds AS (
    SELECT holder_id, avg(amount) + 3 * stddev_samp(amount) AS threshold
    FROM ledger_history WHERE txn_type = 'credit' AND amount > 0 GROUP BY holder_id)
SELECT DISTINCT holder_id, account_id, txn_date, merchant, amount, threshold
FROM {{typed_card_rows card_rows}} JOIN thresholds USING (holder_id)
WHERE txn_date IS NOT NULL AND amount > round(threshold, 9)
