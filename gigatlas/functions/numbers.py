"""Percentage and rounding expressions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this many decimal places are floating-point noise.
_MEANINGFUL_DECIMALS = 9


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(amount: Column | str) -> Column:
    return F.nanvl(amount, F.lit(None))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(_to_column(part) * 100.0, total)


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return percent(_to_column(value) - _to_column(base), base)


def percent_where(condition: Column | str) -> Column:
    """Aggregate to the percentage of rows matching ``condition``, or null for empty input."""
    return percent(F.count_if(condition), F.count("*"))


def sum_where(condition: Column | str, count: Column | str) -> Column:
    """Sum ``count`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(_to_column(condition), _to_column(count))), F.lit(0))


def round_half_up(value: Column | str, decimals: int = 0) -> Column:
    """Round ties away from zero, allowing for floating-point error such as 16.249999999999996."""
    return F.round(F.round(value, _MEANINGFUL_DECIMALS), decimals)


def round_half_even(value: Column | str, decimals: int = 0) -> Column:
    """Like :func:`round_half_up`, but round ties to even (banker's rounding)."""
    return F.bround(F.round(value, _MEANINGFUL_DECIMALS), decimals)


def ranking_key(score: Column | str, decimals: int = _MEANINGFUL_DECIMALS) -> Column:
    """Scale and round a score to a whole number so floating-point noise doesn't break ties."""
    return F.rint(_to_column(score) * 10.0**decimals)
