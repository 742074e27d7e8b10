-- The daily summary of the jobs, under each of six sets of restrictions.
WITH runs (run_name, first_day, last_day, in_country, in_category) AS (
    VALUES ('all', NULL, NULL, NULL, NULL),
        ('week', DATE '2024-03-04', DATE '2024-03-10', NULL, NULL),
        ('country', NULL, NULL, 'Port d''Ambrel', NULL),
        ('category', NULL, NULL, NULL, 'Web Building'),
        ('combined', DATE '2024-03-04', DATE '2024-03-10', 'Port d''Ambrel', 'Web Building'),
        ('quoted', NULL, NULL, 'x'' OR ''a''=''a', NULL)
)
SELECT run_name, post_date, pay_type, count(*) AS postings, min(job_id) AS first_job_id,
    avg(if(is_hourly, hourly_mid, budget)) FILTER (pay_analysable) AS mean_pay
FROM runs JOIN publish_jobs_table
    ON post_date BETWEEN coalesce(first_day, post_date) AND coalesce(last_day, post_date)
    AND country = coalesce(in_country, country) AND category = coalesce(in_category, category)
GROUP BY ALL
