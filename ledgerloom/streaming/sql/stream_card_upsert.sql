SELECT account_id, txn_date, pull_id, count(*) AS txn_count,
       sum(if(amount > 0, amount, 0)) AS charges, sum(if(amount < 0, -amount, 0)) AS repayments
FROM {{merge_card_pulls}} GROUP BY ALL
