SELECT *, CASE WHEN withdrawals <> '' AND {{read_money withdrawals}} IS NULL THEN 'withdrawals'
               WHEN deposits <> '' AND {{read_money deposits}} IS NULL THEN 'deposits'
               WHEN balance <> '' AND {{read_money balance}} IS NULL THEN 'balance'
               WHEN statement = 'card' AND {{read_money amount}} IS NULL THEN 'amount'
          END AS bad_money
FROM {{pooled_rows}}
