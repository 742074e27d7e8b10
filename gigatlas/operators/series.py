"""Daily volume time series and forecasting features.

All series are processed in one job. A series has one row per observed day, so window and array
sizes are bounded by the number of days rather than the number of postings.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.functions import dates, populations
from gigatlas.operators.frames import (
    MARKET_LEVELS,
    Levels,
    aggregate_levels,
    global_aggregate,
    with_sql_columns,
)
from gigatlas.settings import ALL_VALUES
from gigatlas.sources.scratch import materialise

SERIES_KEYS = ["series_level", "category", "country"]
WEEK = 7
LAGS = (1, 2, 3, WEEK)
VOLUME_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    "roll7_mean",
    "roll7_std",
    "roll3_mean",
)
CALENDAR_FEATURES = ("dow", "sin1", "cos1", "sin2", "cos2")
FEATURES = (*VOLUME_FEATURES, *CALENDAR_FEATURES)


def _with_calendar_columns(series: DataFrame, first_day: Column) -> DataFrame:
    return series.select(
        *SERIES_KEYS,
        "post_date",
        "postings",
        F.weekday("post_date").alias("dow"),
        dates.is_weekend("post_date").alias("is_weekend"),
        F.datediff("post_date", first_day).alias("day_idx"),
    )


def market_series(postings: DataFrame) -> DataFrame:
    """Return the market-level rows of :func:`daily_series` without requiring a category column."""
    daily_counts = (
        postings.filter(populations.is_reliable()).groupBy("post_date").count()
    )
    key_columns = dict(zip(SERIES_KEYS, map(F.lit, ("market", ALL_VALUES, ALL_VALUES))))
    series = daily_counts.withColumnRenamed("count", "postings").withColumns(
        key_columns
    )
    return _with_calendar_columns(series, global_aggregate(F.min("post_date")))


def daily_series(postings: DataFrame, levels: Levels = MARKET_LEVELS) -> DataFrame:
    """Count reliable postings per series and day, zero-filling over the market's observed days."""
    daily_counts = materialise(
        postings.filter(populations.is_reliable())
        .groupBy("post_date", "category", "country")
        .count(),
        "daily-cells",
    )
    counts = aggregate_levels(
        daily_counts,
        levels,
        "series_level",
        ["post_date"],
        F.sum("count").alias("postings"),
    )
    key_defaults = {
        key: F.lit(ALL_VALUES) for key in SERIES_KEYS if key not in counts.columns
    }
    zero_filled_days = F.expr(
        "transform(array_except(days, busy.post_date), d -> struct(d AS post_date, 0L AS postings))"
    )
    series = (
        counts.withColumns(key_defaults)
        # The counts are small, but zero-filling expands them, so avoid coalescing to one partition.
        .repartition(
            postings.sparkSession.sparkContext.defaultParallelism, *SERIES_KEYS
        )
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_list(F.struct("post_date", "postings")).alias("busy"))
        .withColumn("days", daily_counts.agg(F.collect_set("post_date")).scalar())
        .select(
            *SERIES_KEYS,
            F.array_min("days").alias("first_day"),
            F.inline(F.concat("busy", zero_filled_days)),
        )
    )
    return _with_calendar_columns(series, F.col("first_day"))


def _fourier_terms(dow: str) -> dict[str, str]:
    harmonics = product((1, 2), ("sin", "cos"))
    return {
        f"{func}{k}": f"{func}(2 * pi() * {k} * {dow} / {WEEK})"
        for k, func in harmonics
    }


def lag_features(series: DataFrame, test_days: int = 8) -> DataFrame:
    """Add lag, rolling and Fourier features, and a chronological ``split`` of each series.

    Lags are measured in observed days. The first week is ``warmup``. The last quarter of the rest,
    clamped between four days and ``test_days``, is ``test``. The days in between are ``train``.
    """
    series_window = f"PARTITION BY {', '.join(SERIES_KEYS)}"
    ordered_window = f"{series_window} ORDER BY post_date"
    row_number = f"row_number() OVER ({ordered_window})"
    n_rows = f"count(*) OVER ({series_window})"

    def build_rolling_expr(agg_func: str, days: int, min_periods: int) -> str:
        frame = f"{ordered_window} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"if({row_number} > {min_periods}, {agg_func}(postings) OVER ({frame}), NULL)"

    test_size = f"least({test_days}, greatest(4, ({n_rows} - {WEEK}) div 4))"
    return with_sql_columns(
        series.select(*SERIES_KEYS, "post_date", "postings", "dow"),
        **{
            f"lag_{lag}": f"lag(postings, {lag}) OVER ({ordered_window})"
            for lag in LAGS
        },
        roll7_mean=build_rolling_expr("avg", WEEK, min_periods=3),
        roll7_std=build_rolling_expr("stddev_samp", WEEK, min_periods=3),
        roll3_mean=build_rolling_expr("avg", 3, min_periods=2),
        **_fourier_terms("dow"),
        split=f"""
            CASE WHEN {row_number} <= {WEEK} THEN 'warmup'
                 WHEN {row_number} > {n_rows} - {test_size} THEN 'test'
                 ELSE 'train' END
        """,
    )


def latest_week(series: DataFrame) -> DataFrame:
    """Return one row per series with its ``last_date`` and last seven values, oldest first."""
    sorted_values = (
        "sort_array(collect_list(struct(post_date, double(postings) AS value))).value"
    )
    return series.groupBy(*SERIES_KEYS).agg(
        F.expr("max(post_date) AS last_date"),
        F.expr(f"slice({sorted_values}, -{WEEK}, {WEEK}) AS history"),
    )


def next_day_feature_exprs(history: str) -> dict[str, str]:
    """Return SQL expressions for the features of the day after ``history``.

    ``history`` holds the :func:`latest_week` values followed by any forecasts so far.
    Unlike :func:`lag_features`, this uses the population standard deviation, not the sample one.
    """

    def slice_last(days: int) -> str:
        return f"slice({history}, -{days}, {days})"

    def aggregate_last(days: int, finish_expr: str) -> str:
        return f"aggregate({slice_last(days)}, 0D, (part, x) -> part + x, total -> {finish_expr})"

    sum_of_squares = f"aggregate({slice_last(WEEK)}, 0D, (part, x) -> part + pow(x - total / {WEEK}, 2))"
    dow = f"weekday(last_date + (size({history}) - {WEEK} + 1))"
    return {
        **{f"lag_{lag}": f"element_at({history}, -{lag})" for lag in LAGS},
        "roll7_mean": aggregate_last(WEEK, f"total / {WEEK}"),
        "roll7_std": aggregate_last(WEEK, f"sqrt({sum_of_squares} / {WEEK})"),
        "roll3_mean": aggregate_last(3, "total / 3"),
        "dow": dow,
        **_fourier_terms(dow),
    }
