SELECT DISTINCT pull_id, row_no, holder_id, account_id, txn_date, merchant, category, amount
FROM {{typed_card_rows card_rows}} WHERE txn_date IS NOT NULL
QUALIFY pull_id = first_value(pull_id) OVER (PARTITION BY account_id, txn_date
                                             ORDER BY pulled_at DESC, pull_id DESC)
