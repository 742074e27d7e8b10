-- The distinct keywords of each title.
SELECT DISTINCT seq, keyword
FROM (SELECT seq, unnest(regexp_extract_all(title_lower, '[a-z][a-z0-9+#.]+')) AS keyword
      FROM clean_postings)
WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop_words)
