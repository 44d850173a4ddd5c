SELECT institution, make_timestamp(epoch_us(pulled_at))::DATE AS pull_day, count(*) AS row_count,
       count(*) - count(txn_date) AS bad_dates, count(bad_money) AS bad_amounts
FROM {{checked_rows}} GROUP BY ALL
