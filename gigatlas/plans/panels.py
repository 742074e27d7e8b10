"""Dashboard panels built solely from a run's saved results."""

import logging
from collections.abc import Callable
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigatlas.functions.numbers import round_half_even, ranking_key
from gigatlas.operators.frames import union_by_name
from gigatlas.operators.keywords import is_real_difference
from gigatlas.operators.ranks import top_per_group
from gigatlas.plans import inputs
from gigatlas.plans.run import AnalysisRun
from gigatlas.session import run_concurrently
from gigatlas.settings import PAY_TYPES, SPRING_2024, Settings
from gigatlas.sources import folders
from gigatlas.sources.exports import export_json, read_csv

TOP_KEYWORDS = 20
# DDL schemas of the saved results that the panels read.
SAVED_RESULT_SCHEMAS = {
    "keyword_pay_tests": """
        pay_type string, keyword string, n_postings bigint, n_without bigint, median_pay double,
        mean_pay double, vs_overall_pct double, u_statistic double, p_value double,
        cliffs_delta double, effect string, significant_fdr boolean
    """,
    "category_momentum": """
        category string, total_postings bigint, avg_share_pct double, share_first_half_pct double,
        share_second_half_pct double, change_pct double, daily_slope_ppt double, r_squared double,
        p_value double, significant_fdr boolean
    """,
    "cleaning_audit": "step_no int, step string, rows_affected bigint, detail string",
    "taxonomy_validation": "seq bigint, tier string, category string, title string, agrees boolean",
}

_log = logging.getLogger(__name__)


class Panel(NamedTuple):
    """Panel definition: source result, function to select and rank rows, and summary columns."""

    source: str
    build: Callable[[DataFrame], DataFrame]
    subject: str
    n_rows: str
    exact_value: str = "double(NULL)"
    estimate: str = "double(NULL)"


def _build_keywords_panel(tests: DataFrame, side: str, track: str) -> DataFrame:
    significant_df = tests.filter((F.col("pay_type") == track) & is_real_difference())
    pay_order = F.desc("median_pay") if side == "premium" else F.asc("median_pay")
    return top_per_group(
        significant_df, ["pay_type"], [pay_order, "keyword"], TOP_KEYWORDS
    )


def _build_momentum_panel(trends: DataFrame) -> DataFrame:
    slope_window = Window.orderBy(ranking_key("daily_slope_ppt").desc(), "category")
    return trends.withColumn("rank", F.row_number().over(slope_window))


def _build_audit_panel(steps: DataFrame) -> DataFrame:
    return steps.withColumn("rank", F.row_number().over(Window.orderBy("step_no")))


def _build_taxonomy_panel(sample: DataFrame) -> DataFrame:
    agreement = round_half_even(F.avg(F.col("agrees").cast("double")), 3)
    tiers = sample.groupBy("tier").agg(
        F.count("*").alias("titles"), agreement.alias("agreement")
    )
    return tiers.withColumn("rank", F.row_number().over(Window.orderBy("tier")))


PANELS = {
    **{
        f"{side}_{pay_type}": Panel(
            "keyword_pay_tests",
            partial(_build_keywords_panel, side=side, track=pay_type),
            *("keyword", "n_postings", "median_pay"),
        )
        for side, pay_type in product(("premium", "discount"), PAY_TYPES)
    },
    "momentum": Panel(
        "category_momentum",
        _build_momentum_panel,
        "category",
        "total_postings",
        "daily_slope_ppt",
    ),
    "audit": Panel("cleaning_audit", _build_audit_panel, "step", "rows_affected"),
    "taxonomy": Panel(
        "taxonomy_validation",
        _build_taxonomy_panel,
        "tier",
        "titles",
        estimate="agreement",
    ),
}


def _significance_counts(results: dict[str, DataFrame]) -> DataFrame:
    """Count total and significant tests for keywords (per pay type) and category trends."""
    keywords = results["keyword_pay_tests"].select(
        F.expr("'keywords_' || pay_type AS tests"),
        is_real_difference().alias("stands_out"),
    )
    trends = results["category_momentum"].selectExpr("'trends'", "significant_fdr")
    agg_exprs = F.count("*").alias("n_tested"), F.count_if("stands_out").alias(
        "n_qualifying"
    )
    return keywords.union(trends).groupBy("tests").agg(*agg_exprs)


def export_panels(spark: SparkSession, run_folder: str) -> DataFrame:
    """Export each panel to ``<run_folder>/panels`` as JSON and summarise the exported rows.

    A panel whose saved result is missing is logged and listed in ``panels/missing``. Its export is
    overwritten with an empty table so that stale data from an earlier run is not displayed.
    """
    results, missing_sources = {}, set()
    for name, schema in SAVED_RESULT_SCHEMAS.items():
        if folders.is_complete(spark, f"{run_folder}/{name}"):
            results[name] = read_csv(spark, f"{run_folder}/{name}", schema)
        else:
            _log.warning("no saved %s in %s: its panels are left out", name, run_folder)
            results[name] = spark.createDataFrame([], schema).limit(0)
            missing_sources.add(name)

    missing_panels = [
        (name, panel.source)
        for name, panel in PANELS.items()
        if panel.source in missing_sources
    ]
    tables = {
        name: panel.build(results[panel.source]) for name, panel in PANELS.items()
    } | {
        "counts": _significance_counts(results),
        "missing": spark.createDataFrame(
            missing_panels, "panel string, saved_result string"
        ).coalesce(1),
    }
    folder = f"{run_folder}/panels"
    tasks = {
        name: partial(export_json, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    exported = run_concurrently(spark, tasks)
    return union_by_name(
        exported[name].selectExpr(
            f"'{name}' AS panel",
            "rank",
            f"{panel.subject} AS subject",
            f"{panel.n_rows} AS n_rows",
            f"{panel.exact_value} AS exact_value",
            f"{panel.estimate} AS estimate",
        )
        for name, panel in PANELS.items()
    )


def export_result_panels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the keyword tests, momentum, audit and taxonomy sample, then export their panels."""
    run = AnalysisRun(
        spark, data_dir, settings, inputs.resolve_output_folder(spark, out_dir)
    )
    run.gather(SAVED_RESULT_SCHEMAS)
    return export_panels(spark, run.folder)
