-- The postings that carry each quality flag.
SELECT flag, count(*) FILTER (met) AS n_rows,
    round_even(round((100 * n_rows / count(*)) * 1e2, 7), 0) / 1e2 AS pct
FROM (
    SELECT NOT in_collection_window AS backfill, is_outage_day AS outage,
        is_partial_day AS partial_day, ts_reliable AS reliable, NOT pay_disclosed AS undisclosed,
        hourly_implausible AS implausible_rate, budget_extreme AS extreme_budget,
        pay_analysable AS analysable
    FROM clean_postings
) UNPIVOT (met FOR flag IN (COLUMNS(*)))
GROUP BY flag
