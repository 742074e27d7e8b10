-- The words and word pairs of every lower-cased text, with their counts.
WITH words AS (
    SELECT text, word, word || ' ' || lead(word) OVER (PARTITION BY text ORDER BY place) AS pair
    FROM (
        SELECT text, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM (SELECT text, regexp_extract_all(text, '[\pL\pN_]+') AS tokens
              FROM (SELECT DISTINCT lower(cleaned) AS text FROM cleaned_texts))
    )
    WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words)
        AND word NOT IN ('the', 'and', 'for', 'with', 'you', 'our')
)
SELECT text AS title_lower, term, count(*)::INT AS term_count
FROM (SELECT text, unnest([word, pair]) AS term FROM words)
WHERE term IS NOT NULL GROUP BY ALL
