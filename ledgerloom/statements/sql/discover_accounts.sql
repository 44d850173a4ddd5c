WITH entries AS (
    SELECT *, unnest(CASE institution
        WHEN 'bank_a' THEN regexp_extract_all(
            regexp_extract(html, '(?s)<div id="pfsTableCA_BANKBanking".*?</div>'),
            '(?s)<a class="uf-account-name-and-link.*?</a>')
        WHEN 'bank_b' THEN regexp_extract_all(
            regexp_extract(html, '(?s)<ul class="accounts-list".*?</ul>'),
            '(?s)<span class="accounts-table__account-name".*?</span>')
        WHEN 'card' THEN regexp_extract_all(
            regexp_extract(html, '(?s)credit-accounts".*'),
            '(?s)<div class="account-name".*?</div>') END) AS entry
    FROM overview_pages),
listed AS (
    SELECT holder_id, institution, {{spaced_text entry}} AS account_name,
           count(DISTINCT page_id) AS page_count,
           min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
    FROM entries GROUP BY ALL)
SELECT *, (SELECT min(a.account_id) FROM accounts a
           WHERE a.holder_id = l.holder_id AND a.institution = l.institution
             AND trim(regexp_replace(a.account_name, '[\s\xA0]+', ' ', 'g')) = l.account_name)
          AS account_id
FROM listed l WHERE account_name <> ''
