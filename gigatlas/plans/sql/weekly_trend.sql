-- Weekly volume and composition, with the change from the week before.
SELECT post_week, count(*) AS postings, count(DISTINCT post_date) AS days,
    round(count(*) / days)::BIGINT AS per_day,
    round((100 * avg(is_hourly::INT))::DECIMAL(30, 9), 1)::DOUBLE AS pct_hourly,
    round((100 * avg(pay_disclosed::INT))::DECIMAL(30, 9), 1)::DOUBLE AS pct_disclosed,
    count(DISTINCT country) AS countries,
    lag(count(*)) OVER (ORDER BY post_week) AS prev_postings,
    round((100 * count(*) / prev_postings - 100)::DECIMAL(30, 9), 1)::DOUBLE AS wow_change_pct
FROM clean_postings WHERE ts_reliable GROUP BY post_week
