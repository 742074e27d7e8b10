-- Frequent keywords by the unclassified titles they occur in.
SELECT keyword, row_number() OVER (ORDER BY n_unmatched DESC, keyword)::INT AS rank,
    n_postings, n_unmatched, 100 * n_unmatched / n_postings AS pct_unmatched
FROM (
    SELECT keyword, count(*) AS n_postings,
        count(*) FILTER (category_tier = 'unmatched') AS n_unmatched
    FROM title_keywords JOIN clean_postings USING (seq) GROUP BY keyword
)
WHERE n_postings >= 150 AND n_unmatched > 0
