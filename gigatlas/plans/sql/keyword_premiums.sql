-- The 25 best and worst paid keywords of each track.
WITH pool AS (
    SELECT *, significant_fdr AND effect <> 'negligible' AS qualified
    FROM keyword_pay_tests
    QUALIFY qualified OR sum(qualified::INT) OVER (PARTITION BY pay_type) < 25
)
SELECT pay_type, side,
    row_number() OVER (PARTITION BY pay_type, side ORDER BY sign * median_pay, keyword)::INT
        AS rank,
    keyword, n_postings, median_pay, vs_overall_pct, cliffs_delta, effect, qualified
FROM (SELECT *, unnest(['premium', 'discount']) AS side, unnest([-1, 1]) AS sign FROM pool)
QUALIFY rank <= 25
