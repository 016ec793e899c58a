WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), passages AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), cut AS (
    SELECT doc_id, place, array_to_string(run[:width], ' ') AS passage
    FROM runs, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM cut JOIN passages USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
