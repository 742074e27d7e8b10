-- Postings per day, all and reliable.
SELECT post_date, count(*) AS all_postings, count(*) FILTER (ts_reliable) AS reliable_postings
FROM clean_postings GROUP BY post_date
