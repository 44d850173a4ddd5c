WITH typed AS (
    SELECT DISTINCT pull_id, row_no, account_id, d.txn_date, shown,
           CASE WHEN taken + given IS NOT NULL OR coalesce(taken, given) <> 0
                THEN coalesce(given, 0)::DECIMAL(28, 2) - abs(coalesce(taken, 0)) END AS moved
    FROM {{typed_bank_rows bank_rows}} JOIN {{normalize_mixed_dates}} d USING (pull_id, row_no)
    WHERE statement = 'bank'),
near AS (
    SELECT *, lag(txn_date IGNORE NULLS) OVER pull AS newer_date,
           lead(txn_date IGNORE NULLS) OVER pull AS older_date, lead(shown) OVER pull AS next_shown,
           lag(if(shown IS NULL, NULL, row_no) IGNORE NULLS) OVER pull AS newer_row,
           lead(if(shown IS NULL, NULL, row_no) IGNORE NULLS) OVER pull AS older_row,
           lag(shown IGNORE NULLS) OVER pull AS newer, lead(shown IGNORE NULLS) OVER pull AS older
    FROM typed WINDOW pull AS (PARTITION BY pull_id ORDER BY row_no)),
restored AS (
    SELECT pull_id, row_no, account_id,
           coalesce(txn_date, if(newer_date = older_date, newer_date, NULL)) AS txn_date,
           coalesce(moved, shown::DECIMAL(28, 2) - next_shown) AS movement,
           coalesce(
               shown,
               older + (SELECT sum(moved) FROM typed t WHERE t.pull_id = n.pull_id
                        AND t.row_no >= n.row_no AND t.row_no < older_row
                        HAVING count(moved) = count(*)),
               newer - (SELECT sum(moved) FROM typed t WHERE t.pull_id = n.pull_id
                        AND t.row_no >= newer_row AND t.row_no < n.row_no
                        HAVING count(moved) = count(*))) AS balance,
           n.txn_date IS NULL OR moved IS NULL OR shown IS NULL AS had_gap
    FROM near n)
SELECT * EXCLUDE (had_gap),
       CASE WHEN txn_date IS NULL OR movement IS NULL OR balance IS NULL THEN 'incomplete'
            WHEN had_gap THEN 'repaired' ELSE 'intact' END AS status
FROM restored
