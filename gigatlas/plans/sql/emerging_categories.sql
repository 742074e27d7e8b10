-- The significant trends, fastest first.
SELECT category, if(daily_slope_ppt > 0, 'rising', 'falling') AS direction,
    row_number() OVER (PARTITION BY direction ORDER BY abs(daily_slope_ppt) DESC, category)::INT
        AS rank,
    daily_slope_ppt, change_pct, r_squared
FROM category_momentum WHERE significant_fdr AND daily_slope_ppt <> 0
