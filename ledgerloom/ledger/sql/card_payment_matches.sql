WITH payments AS (
    SELECT entry_id AS payment_id, holder_id, txn_date, -amount AS amount
    FROM ledger_history WHERE txn_type = 'credit' AND ledger_history.amount < 0),
picks AS (
    SELECT p.payment_id, p.txn_date, w.entry_id AS withdraw_id,
           (p.txn_date - w.txn_date)::INT AS lag_days
    FROM payments p JOIN ledger_history w ON w.holder_id = p.holder_id AND abs(w.amount) = p.amount
    WHERE w.txn_type = 'withdraw' AND p.txn_date - w.txn_date BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY w.txn_date DESC, w.entry_id) = 1),
kept AS (
    FROM picks
    QUALIFY row_number() OVER (PARTITION BY withdraw_id ORDER BY txn_date, payment_id) = 1)
SELECT payments.*, withdraw_id, lag_days FROM payments LEFT JOIN kept USING (payment_id)
