WITH typed AS (
    SELECT *, {{read_date date_text}} AS txn_date, {{read_money withdrawals}} AS taken,
           {{read_money deposits}} AS given, {{read_money balance}} AS shown
    FROM $1)
SELECT * REPLACE (
    nullif(description, '') AS description,
    if(institution = 'bank_b', coalesce(abs(taken), 0), taken) AS withdrawals,
    if(institution = 'bank_b', coalesce(given, 0), given) AS deposits,
    if(institution = 'bank_b', coalesce(shown, 0), shown) AS balance)
FROM typed
