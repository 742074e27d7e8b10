-- The postings that cleaning keeps.
SELECT seq, link, title, published_at
FROM clean_postings
