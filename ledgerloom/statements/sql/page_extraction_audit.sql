SELECT p.pull_id, p.page_no, p.institution, p.account_id, p.found IS NOT NULL AS table_found,
       count(*) FILTER (c.kept) AS kept_rows, count(*) FILTER (NOT c.kept) AS rejected_rows
FROM {{page_tables}} p LEFT JOIN {{page_candidates}} c USING (pull_id, page_no)
GROUP BY ALL
