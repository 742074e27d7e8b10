"""Filter predicates that select subsets of the clean table for analysis.

Cleaning flags suspect rows instead of dropping them, so each analysis applies its own filters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigatlas.settings import UNKNOWN_COUNTRY


def is_reliable() -> Column:
    """Match postings from fully scraped days. Only these are valid for time-series counts."""
    return F.expr("ts_reliable")


def has_valid_pay() -> Column:
    """Match hourly or fixed-price postings with disclosed and plausible pay."""
    return F.expr("pay_analysable")


def has_valid_hourly_rate() -> Column:
    """Match hourly postings with a disclosed and plausible rate."""
    return F.expr("is_hourly AND pay_analysable")


def has_valid_fixed_budget() -> Column:
    """Match fixed-price postings with a disclosed and plausible budget."""
    return F.expr("NOT is_hourly AND pay_analysable")


def has_known_country() -> Column:
    """Match postings whose client specified a country."""
    return F.expr(f"country <> '{UNKNOWN_COUNTRY}'")


def is_confidently_classified() -> Column:
    """Match postings classified by a rule in the ``specific`` tier."""
    return F.expr("category_tier = 'specific'")
