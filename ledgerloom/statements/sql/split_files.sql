WITH split AS (
    SELECT * EXCLUDE (csv_text),
           [[if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1)]
            FOR line IN regexp_extract_all(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''),
                                           '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM (SELECT DISTINCT * FROM statement_files))
SELECT * EXCLUDE (lines), coalesce(lines[1], []) AS header, lines[2:] AS records FROM split
