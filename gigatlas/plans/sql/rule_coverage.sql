-- The titles that each phrase matches, wins and loses.
SELECT r.*, count(p.seq) AS n_matched,
    count(*) FILTER (p.rule_no = r.rule_no) AS n_won,
    count(*) FILTER (p.category <> r.category) AS n_lost
FROM rule_phrases r
LEFT JOIN (SELECT * FROM classified_sightings WHERE origin = 'postings' AND is_first AND usable) p
    ON contains(title_lower, phrase)
GROUP BY ALL
