SELECT DISTINCT pull_id, row_no, holder_id, account_id, txn_date,
       nullif(merchant, '') AS description, amount, 'credit' AS txn_type,
       nullif(category, '') AS category
FROM {{typed_card_rows card_rows}}
