"""Rolling-origin backtests: forecast as of past dates and score against the actuals.

Each series truncated at an origin is treated as a separate series. The regular forecasting
operators therefore recompute the train/test split, model and prediction intervals for every origin
in a single job, without leaking later data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.functions.numbers import percent_where
from gigatlas.operators.forecasting import BASELINE
from gigatlas.operators.series import SERIES_KEYS

FIRST_ORIGIN = 28


def split_at_origins(
    stored_series: DataFrame, first_origin: int = FIRST_ORIGIN
) -> DataFrame:
    """Return each series truncated at every observed day from the ``first_origin``-th onwards.

    ``series_level`` becomes a struct of the original ``level`` and the ``origin``.
    """
    observed_days = stored_series.agg(F.sort_array(F.collect_set("post_date"))).scalar()
    origins = F.expr(
        f"filter(days, (day, at) -> at + 1 >= {first_origin} AND day >= post_date)"
    )
    # The data is small but compute-heavy, so it must not be coalesced into a single partition.
    n_partitions = stored_series.sparkSession.sparkContext.defaultParallelism
    return (
        stored_series.withColumn("days", observed_days)
        .withColumn("origin", F.explode(origins))
        .withColumn("series_level", F.expr("struct(series_level AS level, origin)"))
        .drop("days", "origin")
        .repartition(n_partitions, *SERIES_KEYS)
    )


def score_by_horizon(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compute error metrics and interval coverage per level, ``model`` and horizon.

    Metrics are pooled over all series and origins, skipping days without actuals. ``mae_ratio`` is
    relative to the seasonal baseline, and is null where the baseline's MAE is zero.
    """
    actuals = series.selectExpr(
        *SERIES_KEYS, "post_date AS forecast_date", "postings AS actual"
    )
    abs_error = F.abs(F.col("actual") - F.col("prediction"))
    metrics = (
        forecasts.withColumn("series_level", F.col("series_level.level"))
        .join(actuals, [*SERIES_KEYS, "forecast_date"])
        .groupBy("series_level", "model", "horizon_days")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(abs_error).alias("mae"),
            F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
            percent_where(F.expr("actual BETWEEN lower_95 AND upper_95")).alias(
                "coverage_pct"
            ),
        )
    )
    horizon_window = Window.partitionBy("series_level", "horizon_days")
    baseline_mae = F.max(F.when(F.col("model") == BASELINE, F.col("mae"))).over(
        horizon_window
    )
    return metrics.withColumn("mae_ratio", F.try_divide("mae", baseline_mae))
