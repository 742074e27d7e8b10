-- The 60,000 most used terms that are neither unique nor ubiquitous.
SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS total_count,
    1 + ln((1 + (SELECT count(*) FROM clean_postings)) / (1 + doc_freq)) AS idf
FROM clean_postings JOIN text_terms USING (title_lower)
GROUP BY term HAVING doc_freq BETWEEN 2 AND (SELECT count(*) / 2 FROM clean_postings)
ORDER BY total_count DESC, term LIMIT 60000
