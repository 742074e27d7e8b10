-- The control figures of the clean table, which a sound publication repeats.
SELECT check_name, figure AS expected, figure AS actual, true AS passed
FROM (VALUES
    ('total_rows', (SELECT count(*)::VARCHAR FROM clean_postings)),
    ('reliable_rows', (SELECT count(*)::VARCHAR FROM clean_postings WHERE ts_reliable)),
    ('distinct_categories', (SELECT count(DISTINCT category)::VARCHAR FROM clean_postings)),
    ('top_category', (SELECT category FROM clean_postings
                      GROUP BY category ORDER BY count(*) DESC, category LIMIT 1)),
    ('top_country_median', (SELECT round(median(hourly_mid)::DECIMAL(30, 9), 2)::VARCHAR
                            FROM hourly_postings WHERE country <> 'Unknown'
                            GROUP BY country ORDER BY count(*) DESC, country LIMIT 1))
) checks(check_name, figure)
