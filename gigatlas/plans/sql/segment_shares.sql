-- The reliable postings in each named set of categories.
SELECT segment, count(seq) AS postings,
    100 * count(seq) / (SELECT sum(n) FROM reliable_days) AS pct_share
FROM category_segments
LEFT JOIN clean_postings ON ts_reliable AND list_contains(categories, category)
GROUP BY segment
