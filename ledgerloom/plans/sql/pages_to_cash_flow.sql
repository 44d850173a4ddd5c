WITH raw_bank AS (
    SELECT *, 'bank_b' AS institution FROM {{export_bank_b_statements}}
    UNION ALL
    SELECT * REPLACE (withdrawals::VARCHAR AS withdrawals, deposits::VARCHAR AS deposits,
                      balance::VARCHAR AS balance), 'bank_a'
    FROM {{export_bank_a_statements}}),
raw_card AS {{export_card_statements}},
ledger AS {{daily_ledger}}
SELECT * FROM {{cash_flow_by_month ledger}}
