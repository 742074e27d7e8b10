-- The feed computed from scratch over all deliveries.
SELECT grain, period, count(*) AS postings,
    100 * avg(is_hourly::INT) AS pct_hourly,
    100 * avg(pay_disclosed::INT) AS pct_pay_disclosed,
    median(hourly_mid) FILTER (pay_analysable AND is_hourly) AS median_hourly,
    median(budget) FILTER (pay_analysable AND NOT is_hourly) AS median_budget,
    count(DISTINCT country) AS n_countries,
    count(DISTINCT category) AS n_categories,
    count(DISTINCT post_date) AS days_covered,
    count(*) / days_covered AS postings_per_day
FROM (
    SELECT *, unnest(['daily', 'weekly', 'monthly']) AS grain,
        unnest([post_date::VARCHAR, post_week, post_month]) AS period
    FROM classified_sightings WHERE is_first AND usable AND ts_reliable
)
GROUP BY grain, period
