-- Every sound re-scraped row against the counts and medians of the first scrape.
WITH arrived AS (
    SELECT s.*, coalesce(n, 0) AS country_postings,
        if(n >= 200, country, 'Other (small volume)') AS country_grouped
    FROM derived_sightings s
    LEFT JOIN (SELECT country, count(*) AS n FROM clean_postings GROUP BY country) USING (country)
    WHERE origin = 'rescrapes' AND usable AND link <> ''
), typical AS (
    SELECT country_grouped, pay_type, median(pay_value) AS group_median
    FROM clean_postings WHERE pay_analysable GROUP BY ALL
)
SELECT seq, link, country, country_postings, country_grouped, pay_type, pay_value, group_median,
    if(pay_analysable, pay_value / group_median, NULL) AS pay_ratio
FROM arrived LEFT JOIN typical USING (country_grouped, pay_type)
