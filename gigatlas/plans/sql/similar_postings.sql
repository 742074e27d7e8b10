-- The ten nearest other postings of each viewed one.
WITH pairs AS (
    SELECT a.seq AS source_seq, b.seq, sum(a.weight * b.weight) AS similarity
    FROM build_search_index a JOIN build_search_index b ON a.term = b.term AND a.seq <> b.seq
    WHERE a.seq IN (SELECT seq FROM clean_postings JOIN viewed_postings USING (link))
    GROUP BY ALL
)
SELECT source_seq,
    row_number() OVER (PARTITION BY source_seq ORDER BY round(similarity, 9) DESC, other.seq)::INT
        AS rank,
    other.seq, other.link, similarity, viewed.category = other.category AS same_category
FROM pairs
JOIN clean_postings viewed ON viewed.seq = source_seq
JOIN clean_postings other ON other.seq = pairs.seq
QUALIFY rank <= 10
