-- Each series' last week repeated for 14 days, inside widening bands.
WITH series AS (
    SELECT series_level, category, country, max(post_date) AS last_date,
        list(postings ORDER BY post_date)[-7:] AS week,
        stddev_pop(postings - lag_7) FILTER (split = 'test') AS sigma,
        unnest(range(1, 15))::INT AS horizon_days
    FROM lag_features GROUP BY series_level, category, country HAVING bool_or(split = 'test')
)
SELECT series_level, category, country, horizon_days, last_date + horizon_days AS forecast_date,
    dayname(forecast_date) AS day_name, week[(horizon_days - 1) % 7 + 1]::DOUBLE AS prediction,
    sigma, prediction::BIGINT AS forecast,
    round_even(greatest(prediction - 1.96 * sigma * sqrt(horizon_days), 0), 0)::BIGINT AS lower_95,
    round_even(prediction + 1.96 * sigma * sqrt(horizon_days), 0)::BIGINT AS upper_95,
    if(horizon_days <= 7, 'moderate', 'low') AS confidence
FROM series
