-- Countries ranked by median rate, against the median of all hourly postings.
SELECT country, n AS postings, round(own::DECIMAL(30, 9), 2)::DOUBLE AS median_rate,
    round(world::DECIMAL(30, 9), 2)::DOUBLE AS global_median,
    round((100 * (own / world - 1))::DECIMAL(30, 9), 1)::DOUBLE AS vs_global_pct,
    rank() OVER (ORDER BY own DESC)::INT AS rate_rank
FROM (
    SELECT country, count(*) AS n, median(hourly_mid) AS own,
        (SELECT median(hourly_mid) FROM hourly_postings) AS world
    FROM hourly_postings WHERE country <> 'Unknown' GROUP BY country HAVING n >= 200
)
