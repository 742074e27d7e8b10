"""Main batch job: clean the postings once, run every analysis, and export the results."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import Future
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import (
    cleaning,
    dynamics,
    forecasting,
    geography,
    headlines,
    keywords,
    neighbours,
    quality,
    search,
    series,
    taxonomy,
    trends,
    volume,
)
from gigatlas.operators.frames import combine_single_rows
from gigatlas.plans import forecasts, inputs
from gigatlas.session import run_concurrently
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources import origins
from gigatlas.sources.clean_table import write_clean_table
from gigatlas.sources.exports import export_csv, export_json
from gigatlas.sources.scratch import materialise, new_scratch_path
from gigatlas.sources.search_index import SearchIndex
from gigatlas.sources.tables import read_table

MANIFEST = "manifest"
METRICS = "run_metrics"
CSV_OUTPUTS = (
    "run_findings",
    "cleaning_audit",
    "taxonomy_validation",
    "keyword_pay_tests",
    "category_momentum",
    "daily_category_share",
    "daily_series",
    "model_leaderboard",
    "feature_importance",
    "category_demand",
    "country_rates",
    "recommend_postings",
    "market_dynamics",
    "category_mix_shift",
    "hourly_activity",
    "volume_forecast",
    "category_projection",
)
OUTPUT_FORMATS = {
    inputs.CLEAN_TABLE: "parquet",
    METRICS: "json",
    **dict.fromkeys(CSV_OUTPUTS, "csv"),
}
INPUT_TABLES = (
    "postings",
    "category_rules",
    "stop_words",
    "category_anchors",
    "category_segments",
    "search_requests",
)


class AnalysisRun:
    """The results of a single run, accessed by name, e.g. ``run["country_rates"]``.

    Each result is computed and persisted on first access, then cached, so metrics and findings
    are derived from the same tables that the run exports.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings, folder: str
    ) -> None:
        self.spark = spark
        self.table = cache(partial(read_table, spark, data_dir))
        self.settings = settings
        self.folder = folder
        self._outcomes: dict[str, Future] = {name: Future() for name in RESULT_BUILDERS}
        self._locks = {name: threading.Lock() for name in RESULT_BUILDERS}

    def __getitem__(self, name: str) -> Any:
        future = self._outcomes[name]
        with self._locks[name]:
            if not future.done():
                try:
                    future.set_result(self._store(name, RESULT_BUILDERS[name](self)))
                except Exception as exc:
                    # Cache the exception so that dependent results do not each retry the build.
                    future.set_exception(exc)
        return future.result()

    @property
    def clean(self) -> DataFrame:
        return self[inputs.CLEAN_TABLE]

    def build_index(self) -> SearchIndex:
        return self._index_of(search.INDEXED, f"{self.folder}/{inputs.SEARCH_INDEX}")

    def gather(self, names: Iterable[str]) -> dict[str, Any]:
        """Compute the given results concurrently and return them by name."""
        return run_concurrently(
            self.spark, {name: partial(self.__getitem__, name) for name in names}
        )

    def _index_of(self, columns: Iterable[str], path: str) -> SearchIndex:
        postings = self.clean.select(*columns)
        return SearchIndex.build(
            postings, self.table("stop_words"), path, self.settings.max_terms
        )

    def _store(self, name: str, result: Any) -> Any:
        if name in OUTPUT_FORMATS:
            write_clean = partial(write_clean_table, settings=self.settings)
            writers = {"parquet": write_clean, "json": export_json, "csv": export_csv}
            return writers[OUTPUT_FORMATS[name]](result, f"{self.folder}/{name}")
        return materialise(result, name) if isinstance(result, DataFrame) else result


class SummaryRun(AnalysisRun):
    """A run for metrics or findings only, which skips unused clean columns and listing details."""

    @property
    def clean(self) -> DataFrame:
        return self["analysed_columns"]

    def build_index(self) -> SearchIndex:
        return self._index_of(
            neighbours.EVALUATED, new_scratch_path(self.spark, "index")
        )


def _select_analysis_columns(run: AnalysisRun) -> DataFrame:
    usable_df = cleaning.dedupe_and_parse_postings(run.table("postings")).filter(
        "usable"
    )
    postings = cleaning.derive_columns(usable_df, run.settings)
    required_columns = dict.fromkeys([*neighbours.EVALUATED, *dynamics.COUNTED])
    return taxonomy.classify_titles(postings, run["taxonomy"]).select(
        *required_columns, "hourly_mid", "category_tier", "pay_type", "post_hour"
    )


def _row_counts(run: AnalysisRun) -> DataFrame:
    return combine_single_rows(
        run.table("postings").selectExpr("count(*) AS rows_raw"),
        run.clean.selectExpr(
            "count(*) AS rows_clean", "count_if(ts_reliable) AS rows_ts_reliable"
        ),
    )


def _market_forecast(run: AnalysisRun) -> DataFrame:
    """Forecast at least a week ahead, which the outlook needs regardless of the horizon setting."""
    forecast = run["forest"].forecast(max(run.settings.horizon, series.WEEK))
    return forecast.withColumn("model", F.lit("random_forest"))


def _volume_forecast(run: AnalysisRun) -> DataFrame:
    forecast = run["market_forecast"].filter(
        F.col("horizon_days") <= run.settings.horizon
    )
    return forecast.drop("model", *series.SERIES_KEYS)


RESULT_BUILDERS: dict[str, Callable[[AnalysisRun], Any]] = {
    # Cleaning
    "sightings": lambda run: cleaning.dedupe_and_parse_postings(run.table("postings")),
    "taxonomy": lambda run: taxonomy.Taxonomy.from_rules(run.table("category_rules")),
    inputs.CLEAN_TABLE: lambda run: cleaning.clean_postings(
        **run.gather(["sightings", "taxonomy"]), settings=run.settings
    ),
    "cleaning_audit": lambda run: quality.cleaning_audit(
        run.table("postings"),
        run["sightings"],
        run.clean,
        run.settings.min_country_rows,
    ),
    "analysed_columns": _select_analysis_columns,
    "row_counts": _row_counts,
    "taxonomy_validation": lambda run: taxonomy.taxonomy_validation(
        run.clean, run.table("category_anchors"), run.settings.seed
    ),
    "taxonomy_precision": lambda run: taxonomy.taxonomy_precision(
        run.clean, run.table("category_anchors")
    ),
    # Pay and countries
    "keyword_pay_tests": lambda run: keywords.keyword_pay_tests(
        run.clean,
        run.table("stop_words"),
        run.settings.min_keyword_rows,
        run.settings.fdr_alpha,
    ),
    "country_rates": lambda run: geography.country_rates(
        run.clean, run.settings.min_country_rows
    ),
    "global_median_rate": lambda run: geography.global_median_rate(run.clean),
    "country_kruskal": lambda run: geography.country_kruskal(
        run.clean, run.settings.min_country_rows
    ),
    "concentration_index": lambda run: geography.concentration_index(run.clean),
    "remote_landscape": lambda run: geography.remote_landscape(
        run.clean, run.table("category_segments"), run.settings.min_country_rows
    ),
    # Market trends
    "market_overview": lambda run: volume.market_overview(run.clean),
    "hourly_activity": lambda run: volume.hourly_activity(run.clean),
    "market_dynamics": lambda run: dynamics.market_dynamics(run.clean),
    "daily_category_share": lambda run: trends.daily_category_share(run.clean),
    "category_demand": lambda run: trends.category_demand(run["daily_category_share"]),
    "category_mix_shift": lambda run: trends.category_mix_shift(
        run["daily_category_share"]
    ),
    "category_momentum": lambda run: trends.category_momentum(
        run["daily_category_share"],
        run.settings.min_category_rows,
        run.settings.fdr_alpha,
    ),
    "category_projection": lambda run: trends.category_projection(
        run["daily_category_share"], run.settings.min_category_rows
    ),
    # Forecasts
    "daily_series": lambda run: series.market_series(run.clean),
    "forest": lambda run: forecasts.build_market_forest(
        run["daily_series"], run.settings
    ),
    "model_leaderboard": lambda run: forecasts.rank_models(run["forest"]),
    "feature_importance": lambda run: run["forest"].feature_importance(),
    "market_forecast": _market_forecast,
    "volume_forecast": _volume_forecast,
    "market_outlook": lambda run: forecasting.forecast_outlook(
        run["daily_series"], run["market_forecast"]
    ),
    # Recommendations
    "index": lambda run: run.build_index(),
    "recommend_postings": lambda run: search.recommend_postings(
        run["index"], run.table("search_requests")
    ),
    "recommender_evaluation": lambda run: neighbours.recommender_evaluation(
        run["index"], run.settings.seed
    ),
    # Summaries
    METRICS: lambda run: headlines.build_metrics_document(
        run.gather(headlines.METRIC_SOURCES)
    ),
    "run_findings": lambda run: headlines.build_findings(
        run.gather(headlines.FINDING_SOURCES)
    ),
}


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the run's key metrics as one JSON document and return them as a flattened row."""
    run = SummaryRun(
        spark, data_dir, settings, inputs.resolve_output_folder(spark, out_dir)
    )
    return run[METRICS].select("*", "recommender.*").drop("recommender")


def run_findings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a summary table of the key findings from all analyses."""
    run = SummaryRun(
        spark, data_dir, settings, inputs.resolve_output_folder(spark, out_dir)
    )
    return run["run_findings"]


def _write_manifest(run: AnalysisRun, row_counts: dict[str, int]) -> DataFrame:
    manifest = pa.table(
        {
            "output_name": pa.array(row_counts, pa.string()),
            "file_format": pa.array(
                [OUTPUT_FORMATS[name] for name in row_counts], pa.string()
            ),
            "n_rows": pa.array(row_counts.values(), pa.int64()),
        }
    )
    return export_csv(
        run.spark.createDataFrame(manifest).coalesce(1), f"{run.folder}/{MANIFEST}"
    )


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the clean table, audit, analyses, metrics and findings, and return the manifest.

    The manifest is stored in the output folder. It is cleared first and populated last, so a
    non-empty manifest means that every output is complete and comes from the same run.
    """
    run = AnalysisRun(
        spark, data_dir, settings, inputs.resolve_output_folder(spark, out_dir)
    )
    # Open every input up front so that a missing table fails the run before anything is written.
    run_concurrently(spark, {name: partial(run.table, name) for name in INPUT_TABLES})
    _write_manifest(run, {})
    fingerprints = {
        inputs.CLEAN_TABLE: inputs.clean_table_fingerprint(spark, data_dir, settings),
        inputs.SEARCH_INDEX: inputs.search_index_fingerprint(spark, data_dir, settings),
    }

    def count_output_rows(name: str) -> int:
        return run[name].count()

    tasks = {name: partial(count_output_rows, name) for name in OUTPUT_FORMATS}
    row_counts = run_concurrently(spark, tasks)
    for name, fingerprint in fingerprints.items():
        origins.record(spark, f"{run.folder}/{name}", fingerprint)
    indexed_edition = origins.edition_of(spark, f"{run.folder}/{inputs.CLEAN_TABLE}")
    origins.record(spark, f"{run.folder}/{inputs.SEARCH_INDEX}", indexed_edition)
    return _write_manifest(run, row_counts)
