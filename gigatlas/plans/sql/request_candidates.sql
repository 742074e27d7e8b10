-- Every usable raw row that shares a term with a valid request and passes its filters.
WITH similarities AS (
    SELECT request_id, title.title_lower, sum(query.weight * title.weight) AS similarity
    FROM search_requests
    JOIN cleaned_texts ON raw = query_text
    JOIN text_weights query ON query.title_lower = lower(cleaned)
    JOIN text_weights title USING (term)
    WHERE length(query_text) >= 2 AND coalesce(top_k, 10) BETWEEN 1 AND 50
        AND (min_rate < 0 OR isnan(min_rate)) IS NOT TRUE
    GROUP BY ALL
)
SELECT request_id, coalesce(top_k, 10) AS top_k, coalesce(hybrid, true) AS hybrid, similarity, s.*
FROM similarities
JOIN search_requests r USING (request_id)
JOIN classified_sightings s USING (title_lower)
WHERE usable AND coalesce(r.category, '') IN ('', s.category)
    AND (min_rate IS NULL OR hourly_mid >= min_rate)
