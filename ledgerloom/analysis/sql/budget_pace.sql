WITH now AS (SELECT max(txn_date) AS today FROM ledger_history),
paced AS (
    SELECT holder_id, category, b.month_start, budget,
           sum(if(s.month_start = b.month_start, s.spend, 0)) AS spend,
           sum(if(datediff('month', s.month_start, b.month_start) BETWEEN 1 AND 3
                  AND day(txn_date) > day(today) AND today < last_day(today), s.spend, 0)) AS later
    FROM {{current_budgets}} b JOIN now ON b.month_start = date_trunc('month', today)
    LEFT JOIN {{spending_rows}} s USING (holder_id, category) GROUP BY ALL),
history AS (
    SELECT holder_id, count(DISTINCT month(txn_date)) AS months FROM ledger_history, now
    WHERE datediff('month', txn_date, today) BETWEEN 1 AND 3 AND day(txn_date) > day(today)
    GROUP BY holder_id)
SELECT * EXCLUDE (later, months),
       spend + coalesce(((later * 200)::HUGEINT + months) // (2 * months), 0)::DECIMAL(28, 0) * 0.01
           AS projected,
       CASE WHEN spend > budget THEN 'over' WHEN projected > budget THEN 'at_risk'
            ELSE 'within' END AS status
FROM paced LEFT JOIN history USING (holder_id)
