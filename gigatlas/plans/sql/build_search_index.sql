-- The weight of every term in every posting.
SELECT seq, term, term_count, weight FROM clean_postings JOIN text_weights USING (title_lower)
