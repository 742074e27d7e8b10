-- Fifty equal bins of capped rates and of log budgets.
WITH amounts AS (
    SELECT pay_type, if(is_hourly, least(pay_value, 150), log10(pay_value)) AS x
    FROM clean_postings WHERE pay_analysable
), bins AS (
    SELECT pay_type, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi, unnest(range(1, 51))::INT AS bin_no
    FROM amounts GROUP BY pay_type
)
SELECT pay_type, bin_no, lo + (hi - lo) * (bin_no - 1) / 50 AS bin_low,
    lo + (hi - lo) * bin_no / 50 AS bin_high,
    count(*) FILTER (bin_no = least(floor(round(50 * (x - lo) / (hi - lo), 9)) + 1, 50)) AS postings
FROM bins JOIN amounts USING (pay_type) GROUP BY ALL
