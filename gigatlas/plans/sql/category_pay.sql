-- Volume, confidence and median pay by category.
SELECT category, count(*) AS postings,
    round_even(round((100 * avg((category_tier = 'specific')::INT)) * 1e1, 7), 0) / 1e1
        AS pct_specific_tier,
    median(rate) AS median_hourly, median(price) AS median_budget
FROM priced_postings GROUP BY category
