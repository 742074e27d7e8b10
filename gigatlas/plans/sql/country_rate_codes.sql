-- Country rates with their map codes.
SELECT country, iso3, iso3 IS NOT NULL AS mapped, n_postings,
    round_even(round(median_rate * 1e2, 7), 0) / 1e2 AS median_rate,
    round_even(round(p25 * 1e2, 7), 0) / 1e2 AS p25,
    round_even(round(p75 * 1e2, 7), 0) / 1e2 AS p75
FROM country_rates LEFT JOIN country_codes USING (country)
