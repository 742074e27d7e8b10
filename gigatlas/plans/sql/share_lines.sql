-- The least-squares line of each large category's daily share. The t-test's tail is the finite
-- series of Abramowitz and Stegun, 26.7.3 and 26.7.4.
WITH lines AS (
    SELECT category, sum(n)::BIGINT AS total_postings, count(*) AS days,
        max(day_idx) AS last_day, median(day_idx) AS median_day, avg(share) AS mean_share,
        if(min(share) = max(share), 0, regr_slope(share, day_idx)) AS slope,
        mean_share - slope * avg(day_idx) AS intercept,
        if(min(share) = max(share), 0, least(corr(share, day_idx) ** 2, 1)) AS r_squared
    FROM daily_category_share GROUP BY category HAVING sum(n) >= 500
), series AS (
    SELECT *, sqrt(r_squared) * coalesce(list_sum([
        sqrt(1 - r_squared) ** power
            * coalesce(list_product([(j - 1) / j FOR j IN range(power, 1, -2)]), 1)
        FOR power IN range(days % 2, days - 3, 2)]), 0) AS mass
    FROM lines
)
SELECT * EXCLUDE mass, CASE WHEN days >= 3
    THEN 1 - if(days % 2 = 0, mass, 2 / pi() * (asin(sqrt(r_squared)) + mass)) END AS p_value
FROM series
