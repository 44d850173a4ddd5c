WITH raw_bank AS (FROM bank_rows), raw_card AS (SELECT DISTINCT * FROM card_rows)
SELECT * FROM {{stacked_entries}}
