-- Every raw row of both tables, with the clean columns that follow from the row alone.
WITH raw AS (
    SELECT 'postings' AS origin, * FROM postings
    UNION ALL BY NAME SELECT 'rescrapes' AS origin, * FROM rescrapes
), typed AS (
    SELECT origin, batch_no, seq, title, link, published_date, raw.country AS raw_country,
        row_number() OVER (PARTITION BY link ORDER BY origin, batch_no, seq) = 1 AS is_first,
        CASE WHEN regexp_full_match(published_date,
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
            THEN try_cast(published_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS published_at,
        t.cleaned AS title_clean,
        nullif(c.cleaned, '') AS stated_country,
        coalesce(is_hourly, true) AS is_hourly,
        if(isnan(hourly_low), NULL, hourly_low) AS hourly_low,
        if(isnan(hourly_high), NULL, hourly_high) AS hourly_high,
        if(isnan(budget), NULL, budget) AS budget
    FROM raw
    LEFT JOIN cleaned_texts t ON t.raw = title
    LEFT JOIN cleaned_texts c ON c.raw = country
)
SELECT *,
    title IS NOT NULL AND published_at IS NOT NULL AS usable,
    lower(title_clean) AS title_lower,
    len(regexp_extract_all(title_clean, '[^ ]+'))::INT AS title_word_count,
    published_at::DATE AS post_date,
    (isodow(post_date) - 1)::INT AS post_dow_num,
    (post_date - post_dow_num) || '/' || (post_date - post_dow_num + 6) AS post_week,
    strftime(post_date, '%Y-%m') AS post_month,
    dayname(post_date) AS post_dow,
    hour(published_at)::INT AS post_hour,
    post_dow_num >= 5 AS is_weekend,
    post_date >= DATE '2024-02-13' AS in_collection_window,
    post_date = DATE '2024-03-24' AS is_partial_day,
    post_date = DATE '2024-02-15' AS is_outage_day,
    in_collection_window AND NOT is_partial_day AND NOT is_outage_day AS ts_reliable,
    coalesce(stated_country, 'Unknown') AS country,
    if(is_hourly, 'hourly', 'fixed') AS pay_type,
    list_avg([hourly_low, hourly_high]) AS hourly_mid,
    hourly_high - hourly_low AS hourly_band_width,
    if(is_hourly, hourly_mid, budget) AS pay_value,
    pay_value IS NOT NULL AS pay_disclosed,
    (hourly_mid NOT BETWEEN 3 AND 250) IS TRUE AS hourly_implausible,
    (budget NOT BETWEEN 5 AND 50000) IS TRUE AS budget_extreme,
    pay_disclosed AND NOT if(is_hourly, hourly_implausible, budget_extreme) AS pay_analysable
FROM typed
