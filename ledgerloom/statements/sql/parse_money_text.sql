SELECT money_text, {{read_money money_text}} AS amount,
       coalesce({{read_money money_text}}, 0) AS amount_or_zero, count(*) AS cell_count
FROM (SELECT unnest([withdrawals, deposits, balance]) AS money_text FROM bank_rows
      UNION ALL SELECT amount FROM card_rows)
GROUP BY money_text
