-- Every window of every item, compared with every stretch of as many words of every document.
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL
          SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[place + 1:place + 13], ' ') FOR place IN range(greatest(len(words) - 12, 1))])
               AS passage
    FROM texts
    WHERE kind = 'item' AND len(words) > 0
), places AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE kind = 'document'
), stretches AS (
    SELECT id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM places, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS hit
          FROM stretches JOIN windows USING (passage, width))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
