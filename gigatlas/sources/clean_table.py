"""Storage for the clean table used by all downstream jobs. Each write publishes a full edition."""

from pyspark.sql import DataFrame, SparkSession

from gigatlas import schemas
from gigatlas.operators import cleaning
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.settings import Settings
from gigatlas.sources import editions, folders, scrapes
from gigatlas.sources.exports import export_parquet
from gigatlas.sources.scratch import materialise, scope

CLEAN_TABLE = "clean_postings"


def write_clean_table(clean: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Atomically replace the clean table and return a DataFrame over the written files."""
    with editions.replacing(clean.sparkSession, path) as edition_path:
        if settings.partition_by_day:
            # Rebalance to write few files per day while still splitting skewed partitions.
            return export_parquet(
                clean.hint("rebalance", "post_date"), edition_path, "post_date"
            )
        return export_parquet(clean, edition_path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published clean table, raising ``FileNotFoundError`` if there is none."""
    edition_path = editions.get_current_edition(spark, path)
    if edition_path is None:
        raise FileNotFoundError(f"no complete clean table at {path}")
    return (
        spark.read.schema(schemas.to_ddl(schemas.CLEAN))
        .parquet(edition_path)
        .selectExpr(*schemas.CLEAN)
    )


def load_clean_postings(
    spark: SparkSession,
    table_path: str,
    csv_folder: str,
    taxonomy: Taxonomy,
    settings: Settings,
) -> tuple[DataFrame, str]:
    """Load the stored clean table, falling back to cleaning the scraper's CSV files.

    Returns the postings and their source format, either ``"parquet"`` or ``"csv"``.
    """
    if editions.get_current_edition(spark, table_path):
        return read_clean_table(spark, table_path), "parquet"
    if not folders.exists(spark, csv_folder):
        raise FileNotFoundError(
            f"no clean table at {table_path} and no CSV files at {csv_folder}"
        )
    raw_df = scrapes.to_raw_postings(scrapes.read_landed_files(spark, csv_folder))
    deduped_df = materialise(cleaning.dedupe_and_parse_postings(raw_df), "sightings")
    return cleaning.clean_postings(deduped_df, taxonomy, settings), "csv"


def reclassify(
    spark: SparkSession, path: str, taxonomy: Taxonomy, settings: Settings
) -> DataFrame:
    """Reclassify the clean table's titles and return the postings whose category or tier changed.

    The changes also overwrite the change log at ``<path>_changes``. If nothing changed, neither the
    table nor the log is rewritten. The log is written first, so a failed call is safe to retry.
    """
    previous_df = read_clean_table(spark, path).selectExpr(
        "*", "category AS previous_category", "category_tier AS previous_tier"
    )
    with scope(spark):
        updated_df = classify_titles(previous_df, taxonomy)
        changed_df = updated_df.filter(
            "category <> previous_category OR category_tier <> previous_tier"
        )
        change_log = changed_df.select(
            "seq",
            "link",
            "previous_category",
            "previous_tier",
            "category",
            "category_tier",
        )
        # Classifying twice is cheaper than writing all clean columns twice.
        change_log = materialise(change_log, "moved")
        if change_log.isEmpty():
            return spark.createDataFrame([], change_log.schema)
        exported_log = export_parquet(change_log, f"{path}_changes")
        write_clean_table(updated_df.selectExpr(*schemas.CLEAN), path, settings)
    return exported_log
