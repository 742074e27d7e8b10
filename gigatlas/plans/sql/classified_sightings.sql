-- Every raw row with the first rule that matches its title.
WITH winners AS (
    SELECT title_lower, rule_no, tier, category
    FROM (SELECT DISTINCT title_lower FROM derived_sightings)
    JOIN rule_phrases ON contains(title_lower, phrase)
    QUALIFY row_number() OVER (PARTITION BY title_lower ORDER BY tier = 'fallback', rule_no) = 1
)
SELECT s.*, rule_no,
    coalesce(category, 'Other / Uncategorised') AS category,
    coalesce(tier, 'unmatched') AS category_tier
FROM derived_sightings s LEFT JOIN winners USING (title_lower)
