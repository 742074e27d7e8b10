-- The extremes among the larger countries' median rates on reliable days.
SELECT count(*) AS countries_compared,
    first(country ORDER BY rate DESC, country) AS highest_country, max(rate) AS highest_median,
    first(country ORDER BY rate, country) AS lowest_country, min(rate) AS lowest_median,
    max(rate) / min(rate) AS rate_spread
FROM (SELECT country, median(hourly_mid) AS rate FROM hourly_postings WHERE ts_reliable
      GROUP BY country HAVING count(*) >= 200)
