-- The most similar postings of each request, out of all its candidates.
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, seq)::INT
        AS rank,
    seq, similarity, link, title_clean
FROM request_candidates WHERE origin = 'postings' AND is_first
QUALIFY rank <= top_k
