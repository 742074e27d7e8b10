-- The size, date range, pay and coverage of the clean table.
SELECT count(*) AS total_postings,
    count(*) FILTER (ts_reliable) AS reliable_postings,
    count(*) FILTER (NOT ts_reliable) AS excluded_postings,
    min(post_date) AS first_date,
    max(post_date) AS last_date,
    count(*) FILTER (is_hourly) AS hourly_postings,
    count(*) FILTER (NOT is_hourly) AS fixed_postings,
    count(rate) AS hourly_analysable,
    count(price) AS fixed_analysable,
    round_even(round((100 * avg(pay_disclosed::INT)) * 1e1, 7), 0) / 1e1 AS pct_pay_disclosed,
    round_even(round(median(rate) * 1e2, 7), 0) / 1e2 AS median_hourly_rate,
    round_even(round(median(price) * 1e2, 7), 0) / 1e2 AS median_fixed_budget,
    count(DISTINCT country) AS n_countries,
    count(DISTINCT category) AS n_categories
FROM priced_postings
