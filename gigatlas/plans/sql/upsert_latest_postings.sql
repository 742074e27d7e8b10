-- The last sound sighting of each link.
SELECT link, origin, title_clean, published_at,
    min(published_at) OVER (PARTITION BY link) AS first_published_at, pay_type, pay_value,
    count(*) OVER (PARTITION BY link) AS sightings
FROM derived_sightings WHERE usable AND link <> ''
QUALIFY row_number() OVER (PARTITION BY link ORDER BY origin DESC, batch_no DESC, seq DESC) = 1
