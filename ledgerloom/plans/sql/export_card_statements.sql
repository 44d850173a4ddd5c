SELECT pull_id, row_no, holder_id, account_id, {{spaced_text cells[1]}} AS date_text,
       nullif({{decoded_text regexp_extract(icon, 'title="([^"]*)"', 1)}}, '') AS category,
       {{spaced_text regexp_extract(cells[2], '(?s)<span.*?</span>')}} AS merchant,
       {{spaced_text cells[4]}} AS amount
FROM (SELECT *, regexp_extract(cells[2], '<img[^>]*>') AS icon FROM {{page_candidates}})
WHERE institution = 'card' AND kept
