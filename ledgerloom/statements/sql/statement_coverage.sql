WITH pulls AS (
    SELECT account_id, min(txn_date) AS first_day,
           greatest(max(txn_date), make_timestamp(epoch_us(max(pulled_at)))::DATE) AS last_day
    FROM {{pooled_rows}} WHERE txn_date IS NOT NULL GROUP BY account_id, statement, pull_id),
covered AS (
    SELECT DISTINCT account_id,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM pulls),
runs AS (
    SELECT account_id, min(day) AS from_date, max(day) AS to_date
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS run
          FROM covered)
    GROUP BY account_id, run)
SELECT *, (SELECT count(*) FROM pulls p
           WHERE p.account_id = r.account_id AND p.first_day BETWEEN r.from_date AND r.to_date)
          AS pull_count,
       from_date - lag(to_date) OVER (PARTITION BY account_id ORDER BY from_date) - 1 AS gap_before
FROM runs r
