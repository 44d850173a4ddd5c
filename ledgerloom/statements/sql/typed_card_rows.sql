SELECT * REPLACE ({{read_money amount}} AS amount), {{read_date date_text}} AS txn_date FROM $1
