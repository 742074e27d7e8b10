-- Backward-looking features and the split in time.
WITH days AS (
    SELECT *, row_number() OVER series AS position, count(*) OVER whole AS length,
        list(postings) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS past
    FROM daily_series
    WINDOW whole AS (PARTITION BY series_level, category, country),
        series AS (PARTITION BY series_level, category, country ORDER BY post_date)
)
SELECT series_level, category, country, post_date, postings, dow,
    past[-1] AS lag_1, past[-2] AS lag_2, past[-3] AS lag_3, past[-7] AS lag_7,
    CASE WHEN len(past) >= 3 THEN list_avg(past) END AS roll7_mean,
    CASE WHEN len(past) >= 3 THEN list_stddev_samp(past) END AS roll7_std,
    CASE WHEN len(past) >= 2 THEN list_avg([lag_1, lag_2, lag_3]) END AS roll3_mean,
    sin(2 * pi() * dow / 7) AS sin1, cos(2 * pi() * dow / 7) AS cos1,
    sin(4 * pi() * dow / 7) AS sin2, cos(4 * pi() * dow / 7) AS cos2,
    CASE WHEN position <= 7 THEN 'warmup'
         WHEN length - position < least(8, greatest(4, (length - 7) // 4)) THEN 'test'
         ELSE 'train' END AS split
FROM days
