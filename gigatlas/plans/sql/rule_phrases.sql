-- One row per rule and distinct phrase that can match.
SELECT DISTINCT rule_no, phrase, tier, category
FROM (SELECT *, unnest(phrases) AS phrase FROM category_rules)
WHERE tier IN ('specific', 'fallback') AND phrase <> ''
