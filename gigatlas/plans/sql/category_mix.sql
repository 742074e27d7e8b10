-- The ten largest categories.
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category,
    count(*) AS postings, 100 * count(*) / sum(count(*)) OVER () AS pct_share
FROM clean_postings WHERE ts_reliable GROUP BY category
QUALIFY rank <= 10
