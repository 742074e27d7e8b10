-- Categories by median hourly rate.
SELECT category, count(*) AS hourly_postings,
    round(median(hourly_mid)::DECIMAL(30, 9), 2)::DOUBLE AS median_hourly_rate,
    row_number() OVER (ORDER BY median_hourly_rate DESC, category)::INT AS rank
FROM hourly_postings GROUP BY category HAVING count(*) >= 500
