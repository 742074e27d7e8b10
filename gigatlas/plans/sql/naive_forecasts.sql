-- The two baselines on every test day.
SELECT series_level, category, country, post_date, unnest(['seasonal_naive', 'naive']) AS model,
    postings AS actual, unnest([lag_7, lag_1])::DOUBLE AS prediction
FROM lag_features WHERE split = 'test'
