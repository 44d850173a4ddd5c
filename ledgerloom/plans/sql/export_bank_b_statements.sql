SELECT pull_id, row_no, holder_id, account_id, {{spaced_text cells[1]}} AS date_text,
       coalesce(array_to_string([part FOR part IN [
           {{spaced_text div}}
           FOR div IN regexp_extract_all(cells[2], '(?s)<div[^>]*ng-star-inserted.*?</div>')]
           IF part <> ''], ' '), '') AS description,
       if(regexp_matches(cells[3], '^[^>]*rbc-transaction-list-withdraw'),
          {{spaced_text cells[3]}}, '') AS withdrawals,
       if(regexp_matches(cells[4], '^[^>]*rbc-transaction-list-deposit'),
          {{spaced_text cells[4]}}, '') AS deposits,
       {{spaced_text cells[5]}} AS balance
FROM {{page_candidates}} WHERE institution = 'bank_b' AND kept
