-- The best links of each request among the re-scrapes.
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(max(similarity), 9) DESC, link)::INT
        AS rank,
    link, max(similarity) AS similarity
FROM request_candidates WHERE origin = 'rescrapes' AND link <> ''
GROUP BY request_id, top_k, link
QUALIFY rank <= top_k
