-- The category of each posting.
SELECT seq, category, category_tier
FROM clean_postings
