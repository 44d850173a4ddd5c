CASE WHEN regexp_full_match($1, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') AND right($1, 4) <> '0000'
     THEN try_strptime($1, '%b %d, %Y')::DATE END
