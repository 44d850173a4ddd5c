SELECT date_text, txn_date, txn_date::VARCHAR AS iso_text, year(txn_date)::INT AS year,
       month(txn_date)::INT AS month, count(*) AS row_count
FROM {{pooled_rows}} GROUP BY ALL
