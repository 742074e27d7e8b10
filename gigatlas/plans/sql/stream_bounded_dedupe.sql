-- Every raw row's fate. A link is kept at first, and again once its last kept row is forgotten.
WITH RECURSIVE judged AS (
    SELECT s.origin, seq, link, published_at, delivery, cutoff,
        CASE WHEN (usable AND link <> '') IS NOT TRUE THEN 'unsound'
             WHEN published_at <= cutoff THEN 'late' END AS reason
    FROM derived_sightings s JOIN delivery_cutoffs d ON s.batch_no IS NOT DISTINCT FROM d.batch_no
), kept AS (
    SELECT * FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY delivery, seq) = 1
    UNION ALL
    SELECT later.* FROM kept JOIN judged later ON later.link = kept.link
    WHERE later.reason IS NULL AND kept.published_at + INTERVAL 48 HOUR <= later.cutoff
    QUALIFY row_number() OVER (PARTITION BY later.link ORDER BY later.delivery, later.seq) = 1
)
SELECT origin, seq, judged.link, judged.published_at,
    coalesce(judged.reason, if(kept.link IS NULL, 'repeat', 'kept')) AS status
FROM judged LEFT JOIN kept USING (origin, seq)
