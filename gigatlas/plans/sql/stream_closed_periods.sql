-- The figures of every day and week that a cutoff has passed, over the rows that were kept.
WITH figures AS (
    SELECT grain, period, ending, count(*) AS postings,
        100 * avg(is_hourly::INT) AS pct_hourly,
        100 * avg(pay_disclosed::INT) AS pct_pay_disclosed,
        median(hourly_mid) FILTER (pay_analysable AND is_hourly) AS median_hourly,
        median(budget) FILTER (pay_analysable AND NOT is_hourly) AS median_budget,
        count(DISTINCT country) AS n_countries,
        count(DISTINCT category) AS n_categories,
        count(DISTINCT post_date) AS days_covered,
        count(*) / days_covered AS postings_per_day
    FROM (
        SELECT s.*, unnest(['daily', 'weekly']) AS grain,
            unnest([post_date::VARCHAR, post_week]) AS period,
            unnest([post_date + 1, post_date - post_dow_num + 7]) AS ending
        FROM classified_sightings s JOIN stream_bounded_dedupe USING (origin, seq)
        WHERE status = 'kept' AND ts_reliable
    )
    GROUP BY grain, period, ending
)
SELECT grain, period, batch_no AS closed_by, figures.* EXCLUDE (grain, period, ending)
FROM figures JOIN delivery_cutoffs ON ending <= next_cutoff
QUALIFY row_number() OVER (PARTITION BY grain, period ORDER BY delivery) = 1
