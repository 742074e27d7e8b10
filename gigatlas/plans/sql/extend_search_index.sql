-- The weights of the postings that re-scrapes add.
SELECT seq, term, weight
FROM derived_sightings JOIN text_weights USING (title_lower)
WHERE origin = 'rescrapes' AND is_first AND usable
