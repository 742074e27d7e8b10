"""Baseline forecasts, plus the scoring and prediction intervals shared by all models.

Models produce two kinds of DataFrame. *Predictions* have one row per series, ``model`` and test
day, with ``actual`` and ``prediction``. *Forecast paths* have one row per series, whose ``history``
is the last observed week followed by one prediction for each day after ``last_date``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.functions import dates
from gigatlas.functions.numbers import percent, percent_change, ranking_key
from gigatlas.operators.frames import with_sql_columns
from gigatlas.operators.series import SERIES_KEYS, WEEK, latest_week

BASELINE = "seasonal_naive"
# Ordered by complexity: ties on error are broken in favour of the simpler model.
MODELS = (BASELINE, "naive", "ridge", "random_forest")
Z_95 = 1.96


def to_predictions(
    test_rows: DataFrame, model_sql: str, prediction_sql: str
) -> DataFrame:
    """Convert test rows to predictions, given SQL for the model name and the predicted value."""
    return test_rows.selectExpr(
        *SERIES_KEYS,
        "post_date",
        f"{model_sql} AS model",
        "postings AS actual",
        f"double({prediction_sql}) AS prediction",
    )


def naive_predictions(features: DataFrame) -> DataFrame:
    """Predict each test day with the seasonal naive (lag 7) and naive (lag 1) baselines."""
    baselines_sql = f"stack(2, '{BASELINE}', lag_7, 'naive', lag_1) AS (name, guess)"
    return to_predictions(
        features.filter("split = 'test'").selectExpr("*", baselines_sql),
        "name",
        "guess",
    )


def forecast_seasonal_naive(features: DataFrame, horizon: int) -> DataFrame:
    """Forecast each series by repeating its last observed week."""
    weeks = F.flatten(F.array_repeat("history", horizon // WEEK + 2))
    return latest_week(features).withColumn(
        "history", F.slice(weeks, 1, WEEK + horizon)
    )


def score_models(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per series and model, rank by MAPE and compare with the baseline."""
    abs_error = F.abs(F.col("actual") - F.col("prediction"))
    metrics = predictions.groupBy(*SERIES_KEYS, "model").agg(
        F.count("*").alias("n_test"),
        F.avg(abs_error).alias("mae"),
        F.avg(percent(abs_error, "actual")).alias("mape_pct"),
        # RMSE equals MAE when all errors are equal; don't let rounding push it below MAE.
        F.greatest(F.sqrt(F.avg(abs_error * abs_error)), F.avg(abs_error)).alias(
            "rmse"
        ),
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    complexity = F.array_position(F.lit(list(MODELS)), F.col("model"))
    rank_window = series_window.orderBy(
        ranking_key("mape_pct", 6).asc_nulls_last(), complexity
    )

    def get_baseline(metric: str) -> Column:
        return F.max(F.when(F.col("model") == BASELINE, F.col(metric))).over(
            series_window
        )

    return metrics.withColumn("rank", F.row_number().over(rank_window)).select(
        *SERIES_KEYS,
        "model",
        "rank",
        "n_test",
        "mae",
        "mape_pct",
        "rmse",
        (F.col("rank") < get_baseline("rank")).alias("beats_baseline"),
        percent(
            get_baseline("mape_pct") - F.col("mape_pct"), get_baseline("mape_pct")
        ).alias("error_reduction_pct"),
    )


def model_leaderboard(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank the models on a single series. The result is empty if there is no training data."""
    n_train = features.agg(F.count_if(F.col("split") == "train")).scalar()
    return (
        score_models(predictions)
        .withColumn("n_train", n_train)
        .filter("n_train > 0")
        .select(
            "model",
            "rank",
            "n_train",
            "n_test",
            "mae",
            "mape_pct",
            "rmse",
            "error_reduction_pct",
        )
        .orderBy("rank")
    )


def add_prediction_intervals(
    forecast_paths: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Explode forecast paths to one row per series and day, with 95% prediction intervals.

    Interval width is based on the same model's test residuals and grows with the square root of
    the horizon.
    """
    sigmas = predictions.groupBy(*SERIES_KEYS).agg(
        F.stddev_pop(F.col("actual") - F.col("prediction")).alias("sigma")
    )
    explode_sql = (
        f"posexplode(slice(history, {WEEK + 1}, size(history))) AS (step, prediction)"
    )
    forecasts = with_sql_columns(
        forecast_paths.join(sigmas, SERIES_KEYS).selectExpr("*", explode_sql),
        horizon_days="step + 1",
        forecast_date="last_date + (step + 1)",
        width=f"{Z_95}D * sigma * sqrt(step + 1)",
    )
    return forecasts.withColumn("day_name", dates.day_name("forecast_date")).selectExpr(
        *SERIES_KEYS,
        "horizon_days",
        "forecast_date",
        "day_name",
        "prediction",
        "sigma",
        "try_cast(rint(prediction) AS bigint) AS forecast",
        "try_cast(rint(greatest(prediction - width, 0)) AS bigint) AS lower_95",
        "try_cast(rint(prediction + width) AS bigint) AS upper_95",
        f"if(horizon_days <= {WEEK}, 'moderate', 'low') AS confidence",
    )


def forecast_outlook(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare each ``model``'s first forecast week with the series' last observed week."""
    recent_avg = latest_week(series).selectExpr(
        *SERIES_KEYS,
        f"aggregate(history, 0D, (total, day) -> total + day) / {WEEK} AS recent_avg",
    )
    return (
        forecasts.filter(F.col("horizon_days") <= WEEK)
        .groupBy(*SERIES_KEYS, "model")
        .agg(F.avg("forecast").alias("forecast_avg"))
        .join(recent_avg, SERIES_KEYS)
        .select(
            *SERIES_KEYS,
            "model",
            "recent_avg",
            "forecast_avg",
            percent_change("forecast_avg", "recent_avg").alias("change_pct"),
        )
    )
