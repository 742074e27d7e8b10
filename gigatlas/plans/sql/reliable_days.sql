-- The number of reliable postings on each day.
SELECT post_date, post_dow, is_weekend, count(*) AS n, 100 * avg(is_hourly::INT) AS pct_hourly
FROM clean_postings WHERE ts_reliable GROUP BY ALL
