WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS units, len(units) AS n,
        list_transform([1, 9, 17, 25],
            lambda start: ('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT) AS h
    FROM documents
),
cut AS (
    SELECT doc_id, whole, n,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[:low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:], ''), '') AS tail,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
