-- Daily volume by day of the week.
WITH workdays AS (SELECT avg(n) AS mean FROM reliable_days WHERE NOT is_weekend)
SELECT post_dow, count(*) AS days_observed, round(avg(n))::BIGINT AS avg_postings,
    min(n) AS min_postings, max(n) AS max_postings,
    round((100 * avg(n) / (SELECT mean FROM workdays) - 100)::DECIMAL(30, 9), 1)::DOUBLE
        AS vs_weekday_pct
FROM reliable_days GROUP BY post_dow
