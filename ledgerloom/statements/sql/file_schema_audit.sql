WITH expecting AS (
    SELECT *, if(institution = 'card', ['Date', 'Category', 'Merchant', 'Amount'],
                 ['Date', 'Description', 'Withdrawals', 'Deposits', 'Balance']) AS expected
    FROM {{split_files}}),
compared AS (
    SELECT *, [title FOR title IN expected IF NOT list_contains(header, title)] AS missing,
           [title FOR title IN header IF NOT list_contains(expected, title)] AS extra
    FROM expecting)
SELECT pull_id, institution,
       CASE WHEN len(header) = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(extra) > 0 THEN 'extra_columns' WHEN header <> expected THEN 'reordered'
            ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       len(records) AS record_count,
       len([1 FOR fields IN records IF len(fields) <> len(header)]) AS corrupt_count
FROM compared
