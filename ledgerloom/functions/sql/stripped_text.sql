regexp_replace($1, '^[\s\xA0]+|[\s\xA0]+$', '', 'g')
