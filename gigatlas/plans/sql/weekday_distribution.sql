-- Box-plot figures of daily volume by day of the week.
WITH days AS (
    SELECT post_dow, n,
        quantile_cont(n, 0.25) OVER (PARTITION BY post_dow) AS low,
        quantile_cont(n, 0.75) OVER (PARTITION BY post_dow) AS high,
        n BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM reliable_days
)
SELECT post_dow, count(*) AS days_observed, avg(n) AS mean_postings, min(low) AS q1,
    median(n) AS median_postings, min(high) AS q3,
    min(n) FILTER (inside) AS whisker_low, max(n) FILTER (inside) AS whisker_high,
    coalesce(list(n ORDER BY n) FILTER (NOT inside), []) AS outliers
FROM days GROUP BY post_dow
