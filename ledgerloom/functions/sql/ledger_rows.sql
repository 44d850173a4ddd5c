-- The ledger with the measures that the analyses share.
WITH signed AS (
    SELECT *, CASE WHEN txn_type = 'withdraw' THEN -abs(amount)
                   WHEN txn_type = 'deposits' THEN abs(amount)
                   WHEN txn_type = 'credit' AND amount > 0 THEN -amount
                   ELSE 0 END AS signed
    FROM $1)
SELECT *, greatest(signed, 0) AS income, greatest(-signed, 0) AS spend,
       date_trunc('month', txn_date)::DATE AS month_start,
       coalesce(txn_type IN ('withdraw', 'deposits', 'credit'), false) AS is_real
FROM signed
