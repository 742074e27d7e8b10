-- What must come back from the CSV export.
SELECT seq, title, title_clean, link, published_at, post_date, ts_reliable, country, hourly_mid,
    budget, category
FROM clean_postings
