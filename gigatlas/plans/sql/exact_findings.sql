-- The findings of a run that rest on neither a sample nor the forest.
WITH medians AS (
    SELECT 'keywords_' || pay_type AS analysis, keyword AS name, median_pay AS pay
    FROM keyword_pay_tests WHERE significant_fdr AND effect <> 'negligible'
    UNION ALL
    SELECT 'countries', country, median_rate FROM country_rates
)
SELECT analysis, unnest(['highest', 'lowest', 'spread']) AS measure,
    unnest([first(name ORDER BY pay DESC, name), first(name ORDER BY pay, name), NULL]) AS subject,
    unnest([max(pay), min(pay), max(pay) / min(pay)]) AS exact_value
FROM medians GROUP BY analysis
UNION ALL
SELECT 'momentum', 'fastest_riser', category, daily_slope_ppt
FROM emerging_categories WHERE direction = 'rising' AND rank = 1
UNION ALL
SELECT 'landscape', measure, NULL, figure
FROM remote_landscape
UNPIVOT (figure FOR measure IN (hhi, top_five_pct, peak_trough_ratio, technical_pct, creative_pct))
UNION ALL
SELECT 'projection', unnest(['categories', 'reliable_trends']), NULL,
    unnest([count(*), count(*) FILTER (reliable)])
FROM category_projection
