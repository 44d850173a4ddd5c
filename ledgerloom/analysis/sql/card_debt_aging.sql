WITH card AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY account_id, amount > 0
                                     ORDER BY txn_date, entry_id) AS so_far,
           sum(greatest(-amount, 0)) OVER (PARTITION BY account_id) AS repaid
    FROM ledger_history WHERE txn_type = 'credit' AND account_id IS NOT NULL)
SELECT c.entry_id, c.account_id, c.txn_date, c.amount,
       least(c.amount, greatest(c.so_far - c.repaid, 0)) AS unpaid, r.entry_id AS settled_by,
       greatest(coalesce(r.txn_date, (SELECT max(txn_date) FROM ledger_history)) - c.txn_date, 0)
           AS days_owed
FROM (FROM card WHERE amount > 0) c
ASOF LEFT JOIN (FROM card WHERE amount < 0) r ON c.account_id = r.account_id AND c.so_far <= r.so_far
