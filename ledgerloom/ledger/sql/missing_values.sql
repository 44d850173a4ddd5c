SELECT '$1' AS table_name, column_name, missing, 100 * missing / nullif(all_rows, 0) AS pct,
       (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS place
FROM (UNPIVOT (SELECT count(*) AS all_rows,
                      count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) FROM $1)
      ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE missing)
