-- The daily feed as the batch job computes it.
SELECT period::DATE AS post_date, postings, pct_hourly, pct_pay_disclosed, median_hourly,
    median_budget, n_countries, n_categories
FROM market_dynamics WHERE grain = 'daily'
