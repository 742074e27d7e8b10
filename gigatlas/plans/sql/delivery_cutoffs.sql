-- Every delivery with its cutoff, 48 hours before the latest sound row so far, and the next one's.
SELECT origin, batch_no, row_number() OVER so_far AS delivery,
    max(latest) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 48 HOUR AS cutoff,
    max(latest) OVER so_far - INTERVAL 48 HOUR AS next_cutoff
FROM (SELECT origin, batch_no, max(published_at) FILTER (usable AND link <> '') AS latest
      FROM derived_sightings GROUP BY ALL)
WINDOW so_far AS (ORDER BY origin, batch_no)
