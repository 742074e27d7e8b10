"""Infer a scrape's collection window, outages and partial days from its daily volume.

All window functions here run on one row per date, so their size is bounded by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.operators.frames import with_sql_columns

_LAST_HOUR = 23


def classify_collection_days(postings: DataFrame) -> DataFrame:
    """Return each date's ``postings`` count, weekday ``baseline`` and collection ``status``.

    A date is active if it reaches 10% of the posting-weighted median daily count. The weighting
    keeps a long, sparse backfill from lowering that threshold. The baseline is the median count of
    active dates on the same weekday. Dates before the first active date are ``backfill``. Those
    after the last are ``partial``, as is the last itself if it has no postings from 23:00 UTC on.
    In between, a date that is inactive or below half its baseline is an ``outage``.
    """
    daily_counts = postings.groupBy("post_date").agg(
        F.count("*").alias("postings"), F.max("post_hour").alias("last_hour")
    )
    status = f"""
        CASE WHEN post_date < first_day THEN 'backfill'
             WHEN post_date > last_day THEN 'partial'
             WHEN post_date = last_day AND last_hour < {_LAST_HOUR} THEN 'partial'
             WHEN NOT is_active OR 2 * postings < baseline THEN 'outage'
             ELSE 'reliable' END
    """
    reaches_half = "2 * sum(postings) OVER (ORDER BY postings) >= sum(postings) OVER ()"
    weighted_median = "min(if(reaches_half, postings, NULL)) OVER ()"
    daily_counts = with_sql_columns(daily_counts, reaches_half=reaches_half)
    daily_counts = with_sql_columns(
        daily_counts, is_active=f"10 * postings >= {weighted_median}"
    )
    return with_sql_columns(
        daily_counts,
        baseline="median(if(is_active, postings, NULL)) OVER (PARTITION BY weekday(post_date))",
        first_day="min(if(is_active, post_date, NULL)) OVER ()",
        last_day="max(if(is_active, post_date, NULL)) OVER ()",
    ).selectExpr("post_date", "postings", "baseline", f"{status} AS status")


def calendar(classified_days: DataFrame) -> DataFrame:
    """Reduce :func:`classify_collection_days` output to one row of date settings for cleaning."""
    return classified_days.selectExpr(
        "min(post_date) FILTER (WHERE status <> 'backfill') AS collection_start",
        "sort_array(collect_list(post_date) FILTER (WHERE status = 'partial')) AS partial_days",
        "sort_array(collect_list(post_date) FILTER (WHERE status = 'outage')) AS outage_days",
    )
