-- The postings that are fit for each kind of analysis.
SELECT metric, count(*) FILTER (met) AS n_rows,
    round((100 * n_rows / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS pct
FROM (
    SELECT true AS "Total rows", ts_reliable AS "Time-series reliable",
        pay_disclosed AS "Pay disclosed", pay_analysable AS "Pay analysable",
        category_tier = 'specific' AS "High-confidence category"
    FROM clean_postings
) UNPIVOT (met FOR metric IN (COLUMNS(*)))
GROUP BY metric
