-- Each date's postings, the median of the active dates on its weekday, and what that makes it.
WITH days AS (
    SELECT post_date, count(*) AS postings, max(post_hour) AS last_hour
    FROM clean_postings GROUP BY post_date
), typical AS (
    SELECT min(postings) AS postings FROM days d
    WHERE 2 * (SELECT sum(postings) FROM days WHERE postings <= d.postings)
        >= (SELECT sum(postings) FROM days)
), active AS (
    SELECT * FROM days WHERE 10 * postings >= (SELECT postings FROM typical)
), baselines AS (
    SELECT isodow(post_date) AS dow, median(postings)::DOUBLE AS baseline FROM active GROUP BY dow
)
SELECT post_date, postings, baseline,
    CASE WHEN post_date < (SELECT min(post_date) FROM active) THEN 'backfill'
        WHEN post_date > (SELECT max(post_date) FROM active) THEN 'partial'
        WHEN post_date = (SELECT max(post_date) FROM active) AND last_hour < 23 THEN 'partial'
        WHEN post_date NOT IN (SELECT post_date FROM active) THEN 'outage'
        WHEN postings < baseline / 2 THEN 'outage'
        ELSE 'reliable' END AS status
FROM days LEFT JOIN baselines ON dow = isodow(post_date)
