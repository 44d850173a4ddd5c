WITH forms(form, shape) AS (VALUES
    ('short', '[A-Za-z]{3} \d\d?, \d{4}'),
    ('long', '[A-Za-z]{4,} \d\d?, \d{4}'),
    ('iso', '\d{4}-\d\d-\d\d'),
    ('day_first', '\d\d? [A-Za-z]{3} \d{4}'),
    ('slash', '\d\d?/\d\d?/\d{4}')),
trimmed AS (SELECT DISTINCT statement, pull_id, row_no, trim(date_text, ' ') AS text
            FROM {{pooled_rows}}),
readings AS (
    SELECT *, CASE WHEN form IS NOT NULL AND NOT contains(text, '0000') THEN try_strptime(
        text, ['%b %d, %Y', '%B %d, %Y', '%Y-%m-%d', '%d %b %Y', '%m/%d/%Y'])::DATE END AS txn_date
    FROM trimmed LEFT JOIN forms ON regexp_full_match(text, shape))
SELECT statement, pull_id, row_no, txn_date, if(txn_date IS NULL, 'unreadable', form) AS date_form
FROM readings
