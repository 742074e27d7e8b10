"""Summary metrics and findings for a run, derived from its result tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.functions.numbers import round_half_even
from gigatlas.operators.forecasting import BASELINE
from gigatlas.operators.frames import (
    arg_max,
    arg_min,
    aggregate_to_rows,
    combine_single_rows,
    union_by_name,
)
from gigatlas.operators.keywords import is_real_difference
from gigatlas.operators.trends import emerging_categories

Results = Mapping[str, DataFrame]

RECOMMENDER_METRICS = ("precision_at_k", "random_baseline", "lift_vs_random", "mrr")
LANDSCAPE_METRICS = (
    "hhi",
    "top_five_pct",
    "peak_trough_ratio",
    "technical_pct",
    "creative_pct",
)

METRIC_SOURCES = (
    "recommender_evaluation",
    "model_leaderboard",
    "row_counts",
    "taxonomy_precision",
    "market_overview",
    "global_median_rate",
    "country_kruskal",
    "concentration_index",
)
FINDING_SOURCES = (
    "recommender_evaluation",
    "market_outlook",
    "keyword_pay_tests",
    "country_rates",
    "category_momentum",
    "remote_landscape",
    "category_projection",
)


def build_metrics_document(results: Results) -> DataFrame:
    """Build one row of metrics from :data:`METRIC_SOURCES`, with a ``recommender`` struct."""
    leaderboard = results["model_leaderboard"]
    metrics = combine_single_rows(
        results["row_counts"],
        results["taxonomy_precision"]
        .filter("tier = 'all'")
        .select(round_half_even("agreement", 4).alias("taxonomy_precision_overall")),
        results["market_overview"].select(
            round_half_even("weekend_drop_pct", 1).alias("weekend_drop_pct"),
            round_half_even("pct_hourly_daily_std", 3).alias("pct_hourly_daily_std"),
        ),
        results["global_median_rate"].select(
            round_half_even("median", 2).alias("global_median_hourly")
        ),
        results["country_kruskal"].selectExpr("p_value AS kruskal_p"),
        results["concentration_index"]
        .filter("population = 'reliable'")
        .select(
            round_half_even("hhi", 4).alias("hhi"),
            round_half_even("top_five_pct", 1).alias("top_five_pct"),
        ),
        leaderboard.filter("rank = 1").select(
            F.col("model").alias("best_model"),
            round_half_even("mape_pct", 2).alias("best_mape"),
        ),
        leaderboard.filter(F.col("model") == BASELINE).select(
            round_half_even("mape_pct", 2).alias("baseline_mape"),
            F.expr("rank > 1 AS beats_baseline"),
        ),
        results["recommender_evaluation"].select(*RECOMMENDER_METRICS),
    )
    nested = metrics.withColumn("recommender", F.struct(*RECOMMENDER_METRICS))
    return nested.drop(*RECOMMENDER_METRICS)


def _aggregate_measures(
    rows: DataFrame, **measures: tuple[Column, Column | None]
) -> DataFrame:
    """Return one row per measure from its ``value`` and optional ``subject`` aggregates."""
    null_subject = F.lit(None).cast("string")
    aggregates = {
        name: {
            "subject": null_subject if subject is None else subject,
            "value": value.cast("double"),
        }
        for name, (value, subject) in measures.items()
    }
    return aggregate_to_rows(rows, "measure", aggregates)


def _figures(summary_row: DataFrame, *columns: str) -> DataFrame:
    return _aggregate_measures(
        summary_row, **{name: (F.max(name), None) for name in columns}
    )


def _aggregate_extremes(rows: DataFrame, subject_col: str, value_col: str) -> DataFrame:
    return _aggregate_measures(
        rows,
        highest=(F.max(value_col), arg_max(subject_col, value_col)),
        lowest=(F.min(value_col), arg_min(subject_col, value_col)),
        spread=(F.max(value_col) / F.min(value_col), None),
    )


def build_findings(results: Results) -> DataFrame:
    """Build one row per analysis and non-null measure from :data:`FINDING_SOURCES`.

    Values from a sample or the random forest go in ``estimate``, all others in ``exact_value``.
    """
    significant = results["keyword_pay_tests"].filter(is_real_difference())
    top_rising = emerging_categories(results["category_momentum"]).filter(
        "direction = 'rising' AND rank = 1"
    )
    exact = {
        "keywords_hourly": _aggregate_extremes(
            significant.filter("pay_type = 'hourly'"), "keyword", "median_pay"
        ),
        "keywords_fixed": _aggregate_extremes(
            significant.filter("pay_type = 'fixed'"), "keyword", "median_pay"
        ),
        "countries": _aggregate_extremes(
            results["country_rates"], "country", "median_rate"
        ),
        "momentum": _aggregate_measures(
            top_rising, fastest_riser=(F.max("daily_slope_ppt"), F.max("category"))
        ),
        "landscape": _figures(results["remote_landscape"], *LANDSCAPE_METRICS),
        "projection": _aggregate_measures(
            results["category_projection"],
            categories=(F.count("*"), None),
            reliable_trends=(F.count_if("reliable"), None),
        ),
    }
    estimated = {
        "recommender": _figures(
            results["recommender_evaluation"], *RECOMMENDER_METRICS
        ),
        "forecast": _figures(results["market_outlook"], "forecast_avg", "change_pct"),
    }
    is_exact = F.col("analysis").isin(*exact)
    return (
        union_by_name(
            rows.withColumn("analysis", F.lit(name))
            for name, rows in (exact | estimated).items()
        )
        .filter("value IS NOT NULL")
        .select(
            "analysis",
            "measure",
            "subject",
            F.when(is_exact, F.col("value")).alias("exact_value"),
            F.when(~is_exact, F.col("value")).alias("estimate"),
        )
    )
