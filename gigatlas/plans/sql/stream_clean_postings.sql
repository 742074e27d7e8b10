-- The clean table as the batch job computes it.
SELECT seq, link, title_clean, published_at, post_date, ts_reliable, country, pay_type, pay_value,
    pay_disclosed, pay_analysable, category, category_tier
FROM clean_postings
