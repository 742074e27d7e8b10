"""The tables that a dashboard, a chart or a read-only service shows, computed ahead of time."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gigatlas.operators import (
    categories,
    cleaning,
    dynamics,
    geography,
    keywords,
    pay,
    quality,
    taxonomy,
    trends,
    volume,
)
from gigatlas.operators.frames import union_by_name
from gigatlas.plans import inputs
from gigatlas.plans.preparation import clean_postings
from gigatlas.session import run_concurrently
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources import origins
from gigatlas.sources.clean_table import read_clean_table
from gigatlas.sources.exports import export_json
from gigatlas.sources.tables import read_table

Report = Callable[[DataFrame], DataFrame]


def _reports_by_page(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, list[Report]]:
    raw, stop_words, anchors, codes = (
        read_table(spark, data_dir, name)
        for name in ("postings", "stop_words", "category_anchors", "country_codes")
    )

    def keyword_premiums(clean: DataFrame) -> DataFrame:
        least = settings.min_keyword_rows
        alpha = settings.fdr_alpha
        tests = keywords.keyword_pay_tests(clean, stop_words, least, alpha)
        return keywords.keyword_premiums(tests)

    def category_momentum(clean: DataFrame) -> DataFrame:
        shares = trends.daily_category_share(clean)
        return trends.category_momentum(
            shares, settings.min_category_rows, settings.fdr_alpha
        )

    def country_rate_codes(clean: DataFrame) -> DataFrame:
        rates = geography.country_rates(clean, settings.min_country_rows)
        return geography.country_rate_codes(rates, codes)

    def cleaning_audit(clean: DataFrame) -> DataFrame:
        sightings = cleaning.dedupe_and_parse_postings(raw)
        return quality.cleaning_audit(raw, sightings, clean, settings.min_country_rows)

    def taxonomy_precision(clean: DataFrame) -> DataFrame:
        return taxonomy.taxonomy_precision(clean, anchors)

    return {
        "overview": [
            dynamics.dataset_stats,
            dynamics.market_dynamics,
            volume.market_overview,
            volume.seasonality,
            volume.weekday_distribution,
        ],
        "pay": [pay.pay_histogram, categories.category_pay, keyword_premiums],
        "categories": [
            categories.category_mix,
            categories.category_tier_crosstab,
            categories.category_tier_rollup,
            category_momentum,
        ],
        "geography": [
            country_rate_codes,
            geography.market_concentration,
            geography.concentration_index,
            volume.hourly_activity,
        ],
        "quality": [
            volume.raw_vs_reliable_volume,
            quality.exclusion_flags,
            cleaning_audit,
            taxonomy_precision,
        ],
    }


def export_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the tables behind every dashboard page as JSON, and list them as read back.

    The clean table in ``out_dir`` is reused if it was made from this very input and these
    settings, and is made anew otherwise.
    """
    folder = inputs.resolve_output_folder(spark, out_dir)
    pages = _reports_by_page(spark, data_dir, settings)
    path = f"{folder}/{inputs.CLEAN_TABLE}"
    if not origins.matches(
        spark, path, inputs.clean_table_fingerprint(spark, data_dir, settings)
    ):
        clean_postings(spark, data_dir, settings, folder)
    clean = read_clean_table(spark, path)

    def export(page: str, report: Report) -> DataFrame:
        name = report.__name__
        rows = export_json(report(clean), f"{folder}/dashboard/{page}/{name}")
        return rows.selectExpr(
            f"'{page}' AS page", f"'{name}' AS table_name", "count(*) AS n_rows"
        )

    exports = {
        report.__name__: partial(export, page, report)
        for page, reports in pages.items()
        for report in reports
    }
    return union_by_name(run_concurrently(spark, exports).values())
