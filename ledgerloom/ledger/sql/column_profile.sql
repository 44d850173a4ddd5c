SELECT '$1' AS column_name,
       replace(lower(typeof(min($1))), 'varchar', 'string') AS data_type,
       count(*) AS row_count, count($1) AS non_null, avg(number) AS mean,
       stddev_samp(number) AS stddev, min($1)::VARCHAR AS min_text, max($1)::VARCHAR AS max_text
FROM (SELECT *, CASE WHEN typeof($1) NOT IN ('VARCHAR', 'DATE')
                     THEN try_cast($1::VARCHAR AS DOUBLE) END AS number FROM ledger_history)
