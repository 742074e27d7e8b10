-- The hourly postings with a disclosed and plausible rate.
SELECT * FROM clean_postings WHERE is_hourly AND pay_analysable
