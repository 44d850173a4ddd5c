WITH charges AS (
    SELECT DISTINCT * FROM {{typed_card_rows card_rows}}
    WHERE txn_date IS NOT NULL AND amount IS NOT NULL),
pairs AS (
    SELECT account_id, pull_id, lag(pull_id) OVER w AS previous_pull_id,
           greatest(min(txn_date), lag(min(txn_date)) OVER w) AS first_day,
           least(max(txn_date), lag(max(txn_date)) OVER w) AS last_day
    FROM charges GROUP BY account_id, pull_id
    WINDOW w AS (PARTITION BY account_id ORDER BY min(pulled_at), pull_id))
SELECT p.account_id, p.pull_id, c.txn_date, c.merchant, c.amount, p.previous_pull_id,
       count(*) FILTER (c.pull_id = p.previous_pull_id) AS rows_before,
       count(*) FILTER (c.pull_id = p.pull_id) AS rows_after
FROM pairs p JOIN charges c USING (account_id)
WHERE p.previous_pull_id IS NOT NULL AND c.pull_id IN (p.pull_id, p.previous_pull_id)
  AND c.txn_date BETWEEN p.first_day AND p.last_day
GROUP BY ALL HAVING rows_before <> rows_after
