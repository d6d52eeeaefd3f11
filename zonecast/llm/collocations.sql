WITH pieces AS (
    SELECT doc_id, coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
words AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces
),
phrases AS (
    SELECT lang, unnest(list_transform(range(1, len(w) - k + 2), lambda i: w[i : i + k - 1])) AS p
    FROM words, (VALUES (1), (2), (3)) AS sizes(k)
    WHERE len(w) >= k
),
counts AS (
    SELECT lang, p, array_to_string(p, ' ') AS phrase, count(*) AS f FROM phrases GROUP BY lang, p
),
totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(p) = 1 GROUP BY lang
),
candidates AS (
    SELECT * FROM counts WHERE len(p) > 1 AND f >= 10
),
cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, k, x.f AS l, y.f AS r,
           (1000000::HUGEINT * c.f * c.f) // (x.f::HUGEINT * y.f) AS score
    FROM candidates c
    CROSS JOIN (VALUES (1), (2)) AS places(k)
    JOIN counts x ON x.lang = c.lang AND x.p = c.p[1 : k]
    JOIN counts y ON y.lang = c.lang AND y.p = c.p[k + 1 : len(c.p)]
    WHERE k < len(c.p)
),
weakest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
),
held AS (
    SELECT lang, part, max(f) AS around
    FROM (SELECT lang, f, unnest([p[1:2], p[2:3]]) AS part FROM candidates WHERE len(p) = 3)
    GROUP BY lang, part
),
kept AS (
    SELECT w.* FROM weakest w LEFT JOIN held h ON h.lang = w.lang AND array_to_string(h.part, ' ') = w.phrase
    WHERE h.around IS NULL OR 100 * h.around < 50 * w.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
