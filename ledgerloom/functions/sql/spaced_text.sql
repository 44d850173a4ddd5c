trim(regexp_replace({{decoded_text regexp_replace($1, '<[^>]*>', '', 'g')}}, '[\s\xA0]+', ' ', 'g'))
