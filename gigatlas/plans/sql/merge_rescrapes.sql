-- The clean table of all deliveries together.
SELECT origin, seq, link, title_clean, published_at, ts_reliable, country,
    if(count(*) OVER (PARTITION BY country) < 200, 'Other (small volume)', country)
        AS country_grouped,
    pay_type, pay_value, category
FROM classified_sightings WHERE is_first AND usable
