-- Only the entities that the institutions' pages are known to use.
replace(replace(replace(replace(replace(replace(replace($1,
    '&nbsp;', chr(160)), '&#233;', 'é'), '&#x27;', ''''), '&quot;', '"'), '&lt;', '<'),
    '&gt;', '>'), '&amp;', '&')
