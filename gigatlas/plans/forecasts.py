"""Demand forecasts at the market, category, country and category-country levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import backtest, forecasting, ridge, series, series_forests
from gigatlas.operators.forest import DemandForest
from gigatlas.operators.frames import MARKET_LEVELS, union_by_name
from gigatlas.plans import inputs
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources.scratch import materialise


def daily_series(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return daily volume per series, zero-filling observed days with no postings."""
    return series.daily_series(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Build lag features and a train/test split for each series."""
    return series.lag_features(daily_series(spark, data_dir, settings))


def _materialise_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return materialise(lag_features(spark, data_dir, settings), "features")


def naive_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Predict each series' test days with seasonal naive (lag 7) and naive (lag 1) baselines."""
    return forecasting.naive_predictions(lag_features(spark, data_dir, settings))


def ridge_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Fit a ridge model per series and return one-day-ahead predictions for the test days."""
    features = _materialise_features(spark, data_dir, settings)
    return ridge.ridge_predictions(features, ridge.fit_ridge(features)).drop("model")


def series_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Score the baselines and ridge on each series and compare them with seasonal naive."""
    features = _materialise_features(spark, data_dir, settings)
    ridge_preds = ridge.ridge_predictions(features, ridge.fit_ridge(features))
    scores = forecasting.score_models(
        forecasting.naive_predictions(features).union(ridge_preds)
    )
    return scores.drop("error_reduction_pct")


def _naive_forecast(features: DataFrame, horizon: int) -> DataFrame:
    test_preds = forecasting.naive_predictions(features).filter(
        F.col("model") == forecasting.BASELINE
    )
    return forecasting.add_prediction_intervals(
        forecasting.forecast_seasonal_naive(features, horizon), test_preds
    )


def _ridge_forecast(features: DataFrame, horizon: int) -> DataFrame:
    models = materialise(ridge.fit_ridge(features), "ridge-models")
    test_preds = ridge.ridge_predictions(features, models)
    return forecasting.add_prediction_intervals(
        ridge.ridge_paths(features, models, horizon), test_preds
    )


def _naive_and_ridge_forecasts(features: DataFrame, horizon: int) -> DataFrame:
    forecasters = {forecasting.BASELINE: _naive_forecast, "ridge": _ridge_forecast}
    return union_by_name(
        forecaster(features, horizon).withColumn("model", F.lit(model_name))
        for model_name, forecaster in forecasters.items()
    )


def naive_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Forecast each series by repeating its last week, with widening 95% prediction intervals."""
    return _naive_forecast(
        _materialise_features(spark, data_dir, settings), settings.horizon
    )


def ridge_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return a recursive multi-step forecast from each series' ridge model."""
    return _ridge_forecast(
        _materialise_features(spark, data_dir, settings), settings.horizon
    )


def forecast_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compare next week's forecast with last week's volume for each series and model."""
    features = _materialise_features(spark, data_dir, settings)
    return forecasting.forecast_outlook(
        features, _naive_and_ridge_forecasts(features, series.WEEK)
    )


def backtest_volume_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Run a rolling-origin backtest on all series; return errors and interval coverage by horizon.

    Every observed day from the 28th onward is a forecast origin. The train/test split, model and
    prediction intervals are recomputed at each origin using only the data up to that day.
    """
    volumes = materialise(daily_series(spark, data_dir, settings), "series")
    features = materialise(
        series.lag_features(backtest.split_at_origins(volumes)), "features"
    )
    return backtest.score_by_horizon(
        _naive_and_ridge_forecasts(features, settings.horizon), volumes
    )


def _fit_series_forests(
    spark: SparkSession, data_dir: str, settings: Settings, horizon: int
) -> DataFrame:
    levels = {
        level: MARKET_LEVELS[level] for level in ("market", "category", "country")
    }
    volumes = series.daily_series(
        inputs.load_classified_postings(spark, data_dir, settings), levels
    )
    return series_forests.fit_and_predict(
        series.lag_features(volumes), settings.seed, horizon
    )


def forest_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Predict test days with one random forest per market, category and country series."""
    forest_results = _fit_series_forests(spark, data_dir, settings, horizon=0)
    return series_forests.predictions(forest_results).drop("model")


def forest_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Forecast volume with one random forest per market, category and country series."""
    forest_results = materialise(
        _fit_series_forests(spark, data_dir, settings, settings.horizon), "forests"
    )
    return forecasting.add_prediction_intervals(
        forest_results, series_forests.predictions(forest_results)
    )


def build_market_forest(market: DataFrame, settings: Settings) -> DemandForest:
    """Fit a random forest on the market-level series only."""
    return DemandForest.fit(
        materialise(series.lag_features(market), "features"), settings.seed
    )


def rank_models(forest: DemandForest) -> DataFrame:
    """Rank the market-level random forest, ridge and both baselines on the same test days."""
    features = forest.features
    predictions = [
        forecasting.naive_predictions(features),
        ridge.ridge_predictions(features, ridge.fit_ridge(features)),
        forest.predictions(),
    ]
    return forecasting.model_leaderboard(features, union_by_name(predictions))


def _load_market_series(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return series.market_series(inputs.load_postings(spark, data_dir, settings))


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the market series, feature importances and demand model ranking on the test days."""
    market = inputs.export_csv_table(
        _load_market_series(spark, data_dir, settings), out_dir, "daily_series"
    )
    forest = build_market_forest(market, settings)
    inputs.export_csv_table(forest.feature_importance(), out_dir, "feature_importance")
    return inputs.export_csv_table(rank_models(forest), out_dir, "model_leaderboard")


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Rank the twelve lag and calendar features by importance in the market-level random forest."""
    return build_market_forest(
        _load_market_series(spark, data_dir, settings), settings
    ).feature_importance()


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the random forest's daily market forecast, with widening 95% prediction intervals."""
    forest = build_market_forest(
        _load_market_series(spark, data_dir, settings), settings
    )
    forecast = forest.forecast(settings.horizon).drop(*series.SERIES_KEYS)
    return inputs.export_csv_table(forecast, out_dir, "volume_forecast")
