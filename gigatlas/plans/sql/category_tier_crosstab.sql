-- Postings by category and rule tier.
SELECT category,
    count(*) FILTER (category_tier = 'specific') AS n_specific,
    count(*) FILTER (category_tier = 'fallback') AS n_fallback,
    count(*) FILTER (category_tier = 'unmatched') AS n_unmatched,
    round_even(round((100 * n_specific / count(*)) * 1e1, 7), 0) / 1e1 AS pct_specific
FROM clean_postings GROUP BY category
