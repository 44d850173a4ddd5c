-- Relies on the transaction tables being flat and their attributes double-quoted.
SELECT *, nullif(regexp_extract(html, '(?s)<table class="' || CASE institution
    WHEN 'bank_a' THEN 'td-table td-table-border-row td-table-border-column td-margin-bottom-medium'
    WHEN 'bank_b' THEN 'rbc-transaction-list-table'
    WHEN 'card' THEN 'spend-manager-transaction-table' END || '[ "].*?</table>'), '') AS found
FROM (SELECT DISTINCT * FROM statement_pages)
