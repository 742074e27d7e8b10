-- The runs of hours without a posting.
WITH busy AS (
    SELECT DISTINCT date_trunc('hour', published_at) AS hour
    FROM clean_postings WHERE in_collection_window
), empty AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM busy
    EXCEPT SELECT hour FROM busy
)
SELECT min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS gap_hours
FROM (SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run FROM empty)
GROUP BY run
