SELECT account_id, min(balance_date) AS from_date, max(balance_date) AS to_date,
       count(*) AS day_count, min(balance) AS lowest_balance, avg(balance)::DOUBLE AS mean_balance
FROM (SELECT *, count(*) FILTER (balance >= 0) OVER (PARTITION BY account_id ORDER BY balance_date)
                AS good_days
      FROM {{daily_balances}})
WHERE balance < 0 GROUP BY account_id, good_days
