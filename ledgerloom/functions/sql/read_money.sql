try_cast(regexp_extract(translate($1, '−$, ', '-'),
                        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1)
         AS DECIMAL(18, 2))
