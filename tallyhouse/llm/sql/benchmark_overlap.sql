WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), places AS MATERIALIZED (
    SELECT * EXCLUDE (word),
           list(word) OVER (PARTITION BY entry ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT entry, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM texts)
), windows AS MATERIALIZED (
    SELECT DISTINCT item_id, ahead AS phrase FROM places WHERE is_item AND (place = 0 OR len(ahead) = 10)
), passages AS (
    SELECT entry, place, ahead[1:width] AS phrase
    FROM places JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT entry, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT entry, item_id, unnest(range(place, place + len(phrase))) AS hit
          FROM passages JOIN windows USING (phrase))
    GROUP BY entry
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.entry IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.entry = hits.entry
WHERE NOT is_item
