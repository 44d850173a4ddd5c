WITH intact AS (FROM {{load_statement_files}} WHERE NOT corrupt),
raw_bank AS (FROM intact WHERE institution <> 'card'),
raw_card AS (FROM intact WHERE institution = 'card')
SELECT *, year(txn_date)::INT AS year, month(txn_date)::INT AS month FROM {{daily_ledger}}
