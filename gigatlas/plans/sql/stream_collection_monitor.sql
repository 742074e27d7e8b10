-- Raw rows, links and missing fields per UTC hour.
SELECT coalesce(strftime(published_at, '%Y-%m-%d %H'), 'undated') AS period, count(*) AS n_rows,
    count(DISTINCT link) AS n_links, count(*) - count(title) AS n_untitled,
    count(*) - count(nullif(raw_country, '')) AS n_no_country,
    count(*) - count(coalesce(hourly_low, hourly_high, budget)) AS n_no_pay
FROM derived_sightings WHERE origin = 'postings' GROUP BY period
