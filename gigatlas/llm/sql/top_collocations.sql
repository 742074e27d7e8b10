WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), occurrences AS (
    SELECT lang, width,
        unnest([words[start:start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS words
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM split)
), frequent AS (
    SELECT lang, width, words, array_to_string(words, ' ') AS phrase, count(*) AS a
    FROM occurrences GROUP BY lang, width, words HAVING count(*) >= 30
), weakest AS (
    SELECT cut.lang, cut.width, cut.phrase, cut.a, head.a AS l, rest.a AS r,
        (2000000::HUGEINT * cut.a // (head.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, width)) AS k FROM frequent) cut
    JOIN frequent head ON head.lang = cut.lang AND head.words = cut.words[1:k]
    JOIN frequent rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY score, k) = 1
)
SELECT lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM frequent longer
    WHERE longer.lang = weakest.lang AND longer.width > weakest.width
        AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
        AND 100 * longer.a >= 80 * weakest.a
)
QUALIFY rank <= 2000
