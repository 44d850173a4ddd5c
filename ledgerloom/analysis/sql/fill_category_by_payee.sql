WITH spending AS (
    SELECT *, category NOT IN ('', 'None', 'Debit_Card') AS labelled FROM {{spending_rows}}),
winners AS (
    SELECT payee, category, count(*) AS votes FROM spending WHERE labelled GROUP BY payee, category
    QUALIFY row_number() OVER (PARTITION BY payee ORDER BY votes DESC, category) = 1)
SELECT entry_id, holder_id, coalesce(w.category, 'Debit_Card') AS category,
       coalesce(votes, 0) AS votes
FROM spending LEFT JOIN winners w USING (payee) WHERE NOT labelled
