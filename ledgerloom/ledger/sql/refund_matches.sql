WITH card AS (
    SELECT *, nullif(trim(lower(split_part(description, '#', 1)), ' '), '') AS payee
    FROM ledger_history WHERE txn_type = 'credit' AND amount <> 0),
stacked AS (
    SELECT *, row_number() OVER series AS place, sum(sign(amount)) OVER series AS open_charges
    FROM card
    WINDOW series AS (PARTITION BY holder_id, account_id, payee, abs(amount)
                      ORDER BY txn_date, amount < 0, entry_id))
SELECT r.entry_id AS refund_id, c.entry_id AS charge_id, holder_id, account_id, payee, c.amount,
       c.txn_date AS charged_on, (r.txn_date - c.txn_date)::INT AS lag_days
FROM stacked r JOIN stacked c USING (holder_id, account_id, payee)
WHERE c.amount > 0 AND r.amount = -c.amount AND c.place < r.place AND lag_days <= 90
  AND c.open_charges = r.open_charges + 1
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY c.place DESC) = 1
