WITH latest AS (
    SELECT account_id, make_timestamp(epoch_us(max(pulled_at)))::DATE AS last_pulled_on
    FROM (FROM statement_pages UNION ALL BY NAME FROM statement_files
          UNION ALL BY NAME FROM bank_rows UNION ALL BY NAME FROM card_rows)
    GROUP BY account_id)
SELECT account_id, holder_id, last_pulled_on,
       (last_pulled_on + if(institution = 'card', 90, 30) - today)::INT AS days_left,
       CASE WHEN days_left > 7 THEN 'current' WHEN days_left >= 0 THEN 'due'
            WHEN days_left < 0 THEN 'losing_days' ELSE 'never_pulled' END AS status
FROM accounts
LEFT JOIN (SELECT *, max(last_pulled_on) OVER () AS today FROM latest) USING (account_id)
WHERE account_type IS DISTINCT FROM 'other'
