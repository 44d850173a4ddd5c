WITH holes AS (
    SELECT account_id, today, to_date + 1 AS first_day,
           least(lead(from_date) OVER (PARTITION BY account_id ORDER BY from_date) - 1, today)
               AS last_day
    FROM {{statement_coverage}}, {{last_pull_day}} QUALIFY first_day <= last_day),
offers(institution, offer) AS (
    VALUES ('bank_a', '30 days'), ('bank_a', '120 days'), ('bank_b', '30 days'),
           ('card', '14 days'), ('card', '3 months'), ('card', '6 months'), ('card', '14 months')),
tried AS (
    SELECT *, (today - offer::INTERVAL)::DATE AS start,
           if(start <= last_day, last_day - greatest(start, first_day) + 1, 0) AS days
    FROM holes LEFT JOIN accounts USING (account_id) LEFT JOIN offers USING (institution))
SELECT account_id, first_day AS from_date, last_day AS to_date, institution,
       if(days > 0, offer, NULL) AS pull_window, days AS recoverable_days,
       last_day - first_day + 1 - days AS lost_days
FROM tried
QUALIFY row_number() OVER (PARTITION BY account_id, first_day ORDER BY days DESC, start DESC) = 1
