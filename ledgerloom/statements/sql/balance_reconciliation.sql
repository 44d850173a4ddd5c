WITH typed AS (
    SELECT DISTINCT pull_id, row_no, account_id, shown AS balance,
           coalesce(given, 0)::DECIMAL(28, 2) - abs(coalesce(taken, 0)) AS movement
    FROM {{typed_bank_rows bank_rows}}),
checked AS (
    SELECT *, lead(row_no) OVER w AS previous_row_no, lead(balance) OVER w AS previous_balance
    FROM typed WHERE balance IS NOT NULL WINDOW w AS (PARTITION BY pull_id ORDER BY row_no)),
expected AS (
    SELECT c.pull_id, c.row_no, c.account_id, c.previous_row_no, c.balance,
           any_value(c.previous_balance) + sum(t.movement) AS expected_balance
    FROM checked c JOIN typed t USING (pull_id)
    WHERE t.row_no >= c.row_no AND t.row_no < c.previous_row_no GROUP BY ALL)
SELECT *, balance - expected_balance AS difference FROM expected WHERE balance <> expected_balance
