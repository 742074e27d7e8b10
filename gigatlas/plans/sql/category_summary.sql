-- Volume, pay mix and confidence by category.
SELECT category, count(*) AS postings,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9), 2)::DOUBLE AS pct_of_market,
    round((100 * avg((category_tier = 'specific')::INT))::DECIMAL(30, 9), 1)::DOUBLE
        AS pct_high_confidence,
    count(*) FILTER (is_hourly) AS hourly_jobs,
    count(*) FILTER (NOT is_hourly) AS fixed_jobs,
    round(avg(rate)::DECIMAL(30, 9), 2)::DOUBLE AS avg_hourly_rate,
    round((100 * avg(pay_disclosed::INT))::DECIMAL(30, 9), 1)::DOUBLE AS pct_pay_disclosed
FROM priced_postings GROUP BY category
