"""Input loaders and output helpers shared by the jobs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import cleaning
from gigatlas.operators.frames import union_by_name
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.session import run_concurrently
from gigatlas.settings import Settings
from gigatlas.sources import clean_table, folders, origins, search_index
from gigatlas.sources.exports import export_csv
from gigatlas.sources.scratch import materialise, new_scratch_path
from gigatlas.sources.tables import read_table

CLEAN_TABLE = clean_table.CLEAN_TABLE
SEARCH_INDEX = search_index.SEARCH_INDEX
CALENDAR = "collection_window"


def with_stored_calendar(
    spark: SparkSession, path: str, settings: Settings
) -> Settings:
    """Return a copy of ``settings`` using the calendar saved by ``detect_collection_window``."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"no stored calendar at {path}")
    schema = "collection_start date, partial_days array<date>, outage_days array<date>"
    start, partial_days, outage_days = spark.read.json(
        path, schema, mode="FAILFAST"
    ).first()
    return replace(
        settings,
        collection_start=start,
        partial_days=tuple(partial_days),
        outage_days=tuple(outage_days),
    )


def load_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    return Taxonomy.from_rules(read_table(spark, data_dir, "category_rules"))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record for each link, including records flagged as unusable."""
    return cleaning.dedupe_and_parse_postings(read_table(spark, data_dir, "postings"))


def load_postings(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Lazily load clean postings, without classification or country bucketing."""
    return cleaning.derive_columns(
        sightings(spark, data_dir).filter("usable"), settings
    )


def load_classified_postings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load postings with :func:`load_postings` and assign each a category."""
    return classify_titles(
        load_postings(spark, data_dir, settings), load_taxonomy(spark, data_dir)
    )


def clean_table_fingerprint(
    spark: SparkSession, data_dir: str, settings: Settings
) -> str:
    """Return a hash of the inputs and settings that the clean table depends on."""
    calendar = (settings.collection_start, settings.partial_days, settings.outage_days)
    thresholds = (
        settings.hourly_range,
        settings.budget_range,
        settings.min_country_rows,
    )
    return origins.digest(
        spark, data_dir, ["postings", "category_rules"], (calendar, thresholds)
    )


def search_index_fingerprint(
    spark: SparkSession, data_dir: str, settings: Settings
) -> str:
    """Return a hash of the inputs and settings that the search index depends on."""
    params = (clean_table_fingerprint(spark, data_dir, settings), settings.max_terms)
    return origins.digest(spark, data_dir, ["stop_words"], params)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


def export_csv_table(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Export ``df`` to ``<out_dir>/<name>`` as CSV with a header and read it back."""
    return export_csv(df, f"{resolve_output_folder(df.sparkSession, out_dir)}/{name}")


def export_csv_tables_by(
    df: DataFrame,
    out_dir: str | None,
    name: str,
    split_col: str,
    values: Sequence[str],
    order_by: Column,
) -> DataFrame:
    """Export one ``<name>_<value>`` table per ``split_col`` value with :func:`export_csv_table`."""
    spark = df.sparkSession
    materialised_df = materialise(df, name)
    folder = resolve_output_folder(spark, out_dir)

    def export_subset(value: str) -> DataFrame:
        return export_csv_table(
            materialised_df.filter(F.col(split_col) == value).orderBy(order_by),
            folder,
            f"{name}_{value}",
        )

    return union_by_name(
        run_concurrently(
            spark, {value: partial(export_subset, value) for value in values}
        ).values()
    )
