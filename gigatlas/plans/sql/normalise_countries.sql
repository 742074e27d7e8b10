-- The cleaned and the bucketed country of each posting.
SELECT seq, country, country_grouped
FROM clean_postings
