WITH texts AS (
    SELECT *, [{{packed_text cell}} FOR cell IN cells || [coalesce(nullif(regexp_extract(
        cells[2], '(?s)<div class="td-forscreenreader".*?</div>'), ''), cells[2])]] AS texts
    FROM {{page_candidates}} WHERE institution = 'bank_a' AND kept)
SELECT pull_id, row_no, holder_id, account_id, texts[1] AS date_text,
       {{stripped_text string_split(texts[6], 'View more')[-1]}} AS description,
       coalesce({{read_money texts[3]}}, 0) AS withdrawals,
       coalesce({{read_money texts[4]}}, 0) AS deposits,
       coalesce({{read_money texts[5]}}, 0) AS balance
FROM texts
