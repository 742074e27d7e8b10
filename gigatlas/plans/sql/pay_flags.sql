-- The pay of each posting and its flags.
SELECT seq, is_hourly, pay_type, hourly_low, hourly_high, hourly_mid, hourly_band_width, budget,
    pay_value, pay_disclosed, pay_analysable, hourly_implausible, budget_extreme
FROM clean_postings
