SELECT *, {{read_date date_text}} AS txn_date
FROM (SELECT 'bank' AS statement, * FROM bank_rows
      UNION ALL BY NAME SELECT 'card' AS statement, * FROM card_rows)
