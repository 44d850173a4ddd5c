SELECT holder_id, payee, as_of, (last_date + INTERVAL 1 MONTH)::DATE AS due_date,
       typical_spend AS expected_spend,
       CASE WHEN as_of - last_date < 35 THEN 'upcoming'
            WHEN as_of - last_seen >= 35 THEN 'holder_left'
            WHEN as_of - last_date < 70 THEN 'missed' ELSE 'ended' END AS status
FROM {{recurring_payments}}
JOIN (SELECT holder_id, max(txn_date) AS last_seen, max(max(txn_date)) OVER () AS as_of
      FROM ledger_history GROUP BY holder_id) USING (holder_id)
