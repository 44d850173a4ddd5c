-- Two payees are one edit apart when their common start and end leave at most one character.
WITH RECURSIVE payees AS MATERIALIZED (
    SELECT payee, count(*) AS txn_count, length(payee) AS size
    FROM {{spending_rows}} WHERE payee IS NOT NULL GROUP BY payee),
near AS (
    SELECT a.payee AS a, b.payee AS b, a.size, b.size AS longer
    FROM payees a JOIN payees b ON left(a.payee, 4) = left(b.payee, 4)
    UNION SELECT a.payee, b.payee, a.size, b.size
    FROM payees a JOIN payees b ON right(a.payee, 4) = right(b.payee, 4)),
links AS MATERIALIZED (
    SELECT unnest([a, b]) AS source, unnest([b, a]) AS target FROM near
    WHERE a <> b AND size >= 8 AND longer - size IN (0, 1)
      AND list_bool_or([left(a, i) = left(b, i)
                        AND right(a, longer - 1 - i) = right(b, longer - 1 - i)
                        FOR i IN range(longer)])),
reach(payee, member) AS (
    SELECT payee, payee FROM payees
    UNION SELECT payee, target FROM reach JOIN links ON source = member)
SELECT p.payee, p.txn_count, first(m.payee ORDER BY m.txn_count DESC, m.payee) AS canonical_payee,
       count(*) AS group_size
FROM reach r JOIN payees p ON p.payee = r.payee JOIN payees m ON m.payee = r.member GROUP BY ALL
