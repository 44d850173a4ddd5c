WITH texts AS (
    SELECT doc_id, regexp_extract_all({{lowered_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
phrases(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
places AS (
    SELECT doc_id, label, start FROM placed JOIN phrases ON word = phrase[1] JOIN texts USING (doc_id)
    WHERE words[start + 1 : start + len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
