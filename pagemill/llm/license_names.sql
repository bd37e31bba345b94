-- The columns of license_report that describe where a licence is called by its name.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM texts
), named AS (
    SELECT doc_id, place,
           CASE
               WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
               WHEN word = 'general' AND lead(word) OVER onward = 'public'
                   AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
           END AS label
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(label) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN named USING (doc_id)
GROUP BY doc_id
