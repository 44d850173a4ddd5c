SELECT pull_id, row_no, holder_id, account_id, institution,
       {{file_value 'Date'}} AS date_text, {{file_value 'Description'}} AS description,
       {{file_value 'Withdrawals'}} AS withdrawals, {{file_value 'Deposits'}} AS deposits,
       {{file_value 'Balance'}} AS balance, {{file_value 'Category'}} AS category,
       {{file_value 'Merchant'}} AS merchant, {{file_value 'Amount'}} AS amount, corrupt
FROM (SELECT *, len(fields) <> len(header) AS corrupt
      FROM (SELECT * EXCLUDE (records), unnest(records) AS fields,
                   generate_subscripts(records, 1) - 1 AS row_no
            FROM {{split_files}}))
