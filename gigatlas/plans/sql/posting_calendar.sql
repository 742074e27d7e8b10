-- The calendar fields and reliability flags of each posting.
SELECT seq, post_date, post_week, post_month, post_dow, post_dow_num, post_hour, is_weekend,
    in_collection_window, is_partial_day, is_outage_day, ts_reliable
FROM clean_postings
