-- Volume and mean pay by category in the six largest countries.
SELECT category, country, count(*) AS postings,
    round(avg(rate)::DECIMAL(30, 9), 2)::DOUBLE AS avg_hourly,
    round(avg(price)::DECIMAL(30, 9), 0)::DOUBLE AS avg_budget,
    rank() OVER (PARTITION BY country ORDER BY count(*) DESC)::INT AS rank_in_country
FROM priced_postings
WHERE ts_reliable AND country IN (
    SELECT country FROM clean_postings WHERE country <> 'Unknown'
    GROUP BY country ORDER BY count(*) DESC, country LIMIT 6)
GROUP BY category, country HAVING count(*) >= 50
