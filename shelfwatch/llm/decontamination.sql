-- Every window of every document, looked up among those of the benchmark.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text FROM benchmark
    )
), sized AS (
    SELECT *, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: words[i : i + width - 1]
        )) AS run
    FROM (
        FROM sized
        UNION ALL
        SELECT *, unnest((SELECT list(DISTINCT width) FROM sized)) FROM texts WHERE doc_id NOT NULL
    )
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places,
        list(DISTINCT item_id ORDER BY item_id) FILTER (item_id NOT NULL) AS items
    FROM (
        SELECT found.doc_id, sought.item_id,
            unnest(range(found.start, found.start + found.width)) AS place
        FROM windows found JOIN windows sought USING (run)
        WHERE found.doc_id NOT NULL AND sought.doc_id IS NULL
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id NOT NULL
