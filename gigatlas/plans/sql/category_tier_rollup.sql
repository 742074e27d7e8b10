-- Postings in total, per category, per tier and per both.
SELECT *, count(*) AS postings,
    100 * count(*) / (SELECT count(*) FROM clean_postings) AS pct_of_total
FROM (
    SELECT unnest(['total', 'category', 'tier', 'category_tier']) AS group_level,
        unnest(['*', category, '*', category]) AS category,
        unnest(['*', '*', category_tier, category_tier]) AS category_tier
    FROM clean_postings
)
GROUP BY group_level, category, category_tier
