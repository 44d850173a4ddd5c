WITH table_rows AS (
    SELECT *, regexp_extract_all(
        if(institution = 'bank_a', found, regexp_extract(found, '(?s)<tbody.*?</tbody>')),
        '(?s)<tr[ >].*?</tr>') AS trs
    FROM {{page_tables}}),
each_row AS (
    SELECT * EXCLUDE (html, found, trs), unnest(trs) AS tr, generate_subscripts(trs, 1) AS place
    FROM table_rows),
candidates AS (
    SELECT *, [td FOR td IN regexp_extract_all(tr, '(?s)<td[ >].*?</td>')
               IF institution <> 'bank_b' OR regexp_matches(td, '^[^>]*ng-star-inserted')] AS cells
    FROM each_row
    WHERE CASE institution
        WHEN 'bank_a' THEN place > 1 AND NOT regexp_matches(tr, '^[^>]*td-JShide td-details3')
        WHEN 'bank_b' THEN regexp_matches(tr, '^[^>]*"transaction-list-table-transaction"')
        ELSE true END),
assessed AS (
    SELECT *, CASE institution WHEN 'bank_a' THEN len(cells) = 5
                               WHEN 'bank_b' THEN len(cells) >= 5
                               ELSE len(cells) >= 4 AND contains(cells[2], '<span') END AS kept
    FROM candidates)
SELECT *, row_number() OVER (PARTITION BY institution, pull_id, kept ORDER BY page_no, place) - 1
          AS row_no
FROM assessed
