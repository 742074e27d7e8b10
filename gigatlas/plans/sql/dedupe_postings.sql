-- The first row of each link, and the link's number of rows.
SELECT seq, title, link, published_date, is_hourly,
    if(isnan(hourly_low), NULL, hourly_low) AS hourly_low,
    if(isnan(hourly_high), NULL, hourly_high) AS hourly_high,
    if(isnan(budget), NULL, budget) AS budget,
    country, count(*) OVER (PARTITION BY link) AS copies
FROM postings
QUALIFY seq = min(seq) OVER (PARTITION BY link)
