-- Whether each classified title holds an anchor term of its category.
SELECT seq, category_tier AS tier, category, title_clean[:70] AS title,
    list_bool_or([contains(title_lower, anchor) FOR anchor IN anchors IF anchor <> '']) AS agrees
FROM clean_postings LEFT JOIN category_anchors USING (category)
WHERE category_tier <> 'unmatched'
