WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
),
occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - width + 2),
        lambda start: words[start:start + width - 1])) AS words
    FROM pieces, range(1, 4) AS widths(width)
),
counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
),
candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
),
cuts AS (
    SELECT *, words[:k] AS head, words[k + 1:] AS tail
    FROM candidates, range(1, 3) AS places(k)
    WHERE k < len(words)
),
scored AS (
    SELECT cuts.lang, cuts.words, cuts.f AS a, heads.f AS l, tails.f AS r,
        CAST(1000000::HUGEINT * a * a // (l::HUGEINT * r) AS BIGINT) AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.words = cuts.head
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.words = cuts.tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
parts AS (
    SELECT lang, unnest([head, tail]) AS words, f FROM cuts
),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored
    ANTI JOIN parts
        ON parts.lang = scored.lang AND parts.words = scored.words AND 100 * f >= 50 * a
),
totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM standing
JOIN totals USING (lang)
QUALIFY rank <= 2000
