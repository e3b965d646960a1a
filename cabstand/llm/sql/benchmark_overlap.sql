WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, false AS is_item, text
    FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, true, text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
),
document_words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first_word
    FROM worded
    WHERE NOT is_item
),
document_windows AS (
    SELECT row_no, first_word, width, array_to_string(ahead[:width], ' ') AS phrase
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width,
               list(word) OVER (
                   PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
               ) AS ahead
        FROM document_words
    )
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(first_word, first_word + width)) AS word_no
        FROM document_windows JOIN item_windows USING (phrase, width)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
