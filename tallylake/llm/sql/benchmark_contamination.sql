WITH document_words AS (
    SELECT row_number() OVER () AS document, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(13, len(words)) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM item_words WHERE len(words) > 0
), placed AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), ahead AS (
    SELECT document, place, list(word) OVER (
        PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), passages AS (
    SELECT document, place, array_to_string(words[1:size], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hit_words AS (
    SELECT document, item_id, unnest(range(place, place + size)) AS place
    FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT document, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words GROUP BY document
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN hits USING (document)
