-- The clean postings with their analysable hourly rate or fixed price.
SELECT *,
    CASE WHEN pay_analysable AND is_hourly THEN hourly_mid END AS rate,
    CASE WHEN pay_analysable AND NOT is_hourly THEN budget END AS price
FROM clean_postings
