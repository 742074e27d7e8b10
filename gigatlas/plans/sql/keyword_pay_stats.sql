-- Typical pay of each frequent keyword on each track.
WITH paid AS (
    SELECT seq, pay_type, pay_value, median(pay_value) OVER (PARTITION BY pay_type) AS track_median
    FROM clean_postings WHERE pay_analysable
)
SELECT pay_type, keyword, count(*) AS n_postings, median(pay_value) AS median_pay,
    avg(pay_value) AS mean_pay, 100 * (median_pay / min(track_median) - 1) AS vs_overall_pct
FROM paid JOIN title_keywords USING (seq)
GROUP BY pay_type, keyword HAVING count(*) >= 150
