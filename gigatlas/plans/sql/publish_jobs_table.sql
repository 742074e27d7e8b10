-- The clean postings numbered by seq.
SELECT row_number() OVER (ORDER BY seq) AS job_id, title, link, published_at, post_date, post_week,
    post_month, post_dow, post_hour, is_weekend, ts_reliable, pay_disclosed, pay_analysable,
    country, country_grouped, is_hourly, pay_type, hourly_low, hourly_high, hourly_mid, budget,
    category, category_tier
FROM clean_postings
