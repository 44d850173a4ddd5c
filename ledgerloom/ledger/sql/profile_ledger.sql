SELECT * FROM {{column_profile entry_id}}
UNION ALL {{column_profile holder_id}}
UNION ALL {{column_profile account_id}}
UNION ALL {{column_profile txn_date}}
UNION ALL {{column_profile description}}
UNION ALL {{column_profile amount}}
UNION ALL {{column_profile txn_type}}
UNION ALL {{column_profile category}}
