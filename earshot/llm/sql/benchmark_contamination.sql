WITH texts AS (
    SELECT true AS is_item, NULL AS doc_id, CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, NULL, text FROM documents
), worded AS (
    SELECT is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, doc_id, item_id, width,
           unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (run)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
