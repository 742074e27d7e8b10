"""UTC date and hour expressions. Each function takes a column name.

Values are derived from epoch seconds, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SATURDAY = 5
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The only timestamp format the scraper writes, e.g. 2024-03-01 10:00:00+00:00.
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def parse_timestamp(text_col: str) -> Column:
    """Parse a scraped timestamp, returning null for any other format or an invalid value."""
    return F.expr(
        f"CASE WHEN {text_col} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text_col} AS timestamp_ltz) END"
    )


def utc_date(ts_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY})))"
    )


def epoch_hour(ts_col: str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.expr(f"floor(unix_seconds({ts_col}) / {SECONDS_PER_HOUR})")


def utc_hour(ts_col: str) -> Column:
    return F.expr(
        f"int(pmod(unix_seconds({ts_col}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def day_name(date_col: str) -> Column:
    return F.expr(f"get(array{DAY_NAMES}, weekday({date_col}))")


def is_weekend(date_col: str) -> Column:
    return F.expr(f"weekday({date_col}) >= {SATURDAY}")


def day_label(date_col: str) -> Column:
    return F.expr(f"string({date_col})")


def week_label(date_col: str) -> Column:
    """Format a date as its Monday-to-Sunday week, e.g. ``2024-02-12/2024-02-18``."""
    return F.expr(
        f"string({date_col} - weekday({date_col})) || '/' || string({date_col} + (6 - weekday({date_col})))"
    )


def month_label(date_col: str) -> Column:
    """Format a date as its year and month, e.g. ``2024-02``."""
    return F.expr(f"left(string({date_col}), 7)")


def hour_label(ts_col: str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. ``2024-02-12 09``."""
    hour = F.lpad(utc_hour(ts_col).cast("string"), 2, "0")
    return F.concat(utc_date(ts_col).cast("string"), F.lit(" "), hour)
