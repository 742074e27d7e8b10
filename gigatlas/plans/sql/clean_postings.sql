-- The usable first sightings with all their clean columns.
SELECT seq, title, title_clean, title_lower, title_word_count, link, published_at, post_date,
    post_week, post_month, post_dow, post_dow_num, post_hour, is_weekend, in_collection_window,
    is_partial_day, is_outage_day, ts_reliable, country,
    if(count(*) OVER (PARTITION BY country) < 200, 'Other (small volume)', country)
        AS country_grouped,
    is_hourly, pay_type, hourly_low, hourly_high, hourly_mid, hourly_band_width, budget, pay_value,
    pay_disclosed, pay_analysable, hourly_implausible, budget_extreme, category, category_tier
FROM classified_sightings
WHERE origin = 'postings' AND is_first AND usable
