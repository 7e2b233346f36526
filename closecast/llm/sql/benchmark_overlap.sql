-- Every window of every document, looked up among the windows of the benchmark.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, n_words, place,
           string_agg(word, ' ') OVER (
               PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM (SELECT DISTINCT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded), widths
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows b USING (phrase)
    WHERE NOT d.is_item AND b.is_item AND b.width = least(b.n_words, 13)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
