SELECT *, spend::DOUBLE / sum(spend) OVER w AS share,
       (row_number() OVER (w ORDER BY spend DESC, category))::INT AS place
FROM (SELECT holder_id, category, count(*) AS txn_count, sum(spend) AS spend
      FROM {{spending_rows}} GROUP BY ALL)
WINDOW w AS (PARTITION BY holder_id)
