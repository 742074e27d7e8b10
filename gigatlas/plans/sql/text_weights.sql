-- The unit TF-IDF vector of every lower-cased text.
SELECT title_lower, term, term_count,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY title_lower)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw
      FROM text_terms JOIN search_vocabulary USING (term))
