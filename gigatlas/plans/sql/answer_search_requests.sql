-- The outcome of every search request.
SELECT request_id,
    CASE WHEN coalesce(length(query_text), 0) < 2 THEN 'bad_query'
         WHEN top_k NOT BETWEEN 1 AND 50 THEN 'bad_k'
         WHEN min_rate < 0 OR isnan(min_rate) THEN 'bad_min_rate'
         WHEN found IS NULL THEN 'no_match' ELSE 'ok' END AS status,
    coalesce(len(found), 0)::INT AS n_results, coalesce(found, []) AS links, top_score
FROM search_requests
LEFT JOIN (
    SELECT request_id, list(link ORDER BY rank) AS found,
        round(arg_min(score, rank), 4) AS top_score
    FROM recommend_postings GROUP BY request_id
) USING (request_id)
