SELECT make_timestamp(epoch_us(max(pulled_at)))::DATE AS today
FROM (SELECT pulled_at FROM bank_rows UNION ALL SELECT pulled_at FROM card_rows)
