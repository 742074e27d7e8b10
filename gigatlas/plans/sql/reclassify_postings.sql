-- Each clean posting's labels under the fallback rules alone, and under all rules.
WITH winners AS (
    SELECT title_lower, arg_min(category, rule_no) AS earlier
    FROM (SELECT DISTINCT title_lower FROM clean_postings)
    JOIN rule_phrases ON tier = 'fallback' AND contains(title_lower, phrase)
    GROUP BY title_lower
)
SELECT seq, link,
    coalesce(earlier, 'Other / Uncategorised') AS previous_category,
    if(earlier IS NULL, 'unmatched', 'fallback') AS previous_tier,
    category, category_tier,
    category <> previous_category OR category_tier <> previous_tier AS changed
FROM clean_postings LEFT JOIN winners USING (title_lower)
