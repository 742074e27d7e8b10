-- The rows that break each invariant of the clean table.
SELECT check_name, count(*) FILTER (broken) AS violations, min(seq) FILTER (broken) AS first_seq,
    violations = 0 AS passed
FROM (
    SELECT seq,
        is_hourly AND budget IS NOT NULL AS hourly_with_budget,
        NOT is_hourly AND hourly_mid IS NOT NULL AS fixed_with_rate,
        count(*) OVER (PARTITION BY link) > 1 AS repeated_link,
        (title || country || category) IS NULL AS missing_label,
        ts_reliable AND (NOT in_collection_window OR is_partial_day OR is_outage_day)
            AS unreliable_day_counted,
        NOT pay_disclosed AND pay_value IS NOT NULL AS imputed_pay,
        hourly_implausible AND pay_analysable AS implausible_rate_analysed,
        budget_extreme AND pay_analysable AS extreme_budget_analysed
    FROM clean_postings
) UNPIVOT (broken FOR check_name IN (COLUMNS(* EXCLUDE seq)))
GROUP BY check_name
