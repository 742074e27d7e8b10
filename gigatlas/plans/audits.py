"""Data quality audits for the raw scrape, the cleaning steps and the category rules."""

from pyspark.sql import DataFrame, SparkSession

from gigatlas.operators import (
    categories,
    cleaning,
    collection_window,
    dynamics,
    keywords,
    quality,
    sketches,
    taxonomy,
)
from gigatlas.plans import inputs
from gigatlas.plans.preparation import clean_postings
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources.exports import export_json
from gigatlas.sources.scratch import materialise
from gigatlas.sources.tables import read_table


def cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the number of rows each cleaning step read, dropped or flagged."""
    raw = read_table(spark, data_dir, "postings")
    deduplicated = materialise(
        cleaning.dedupe_and_parse_postings(raw).drop("link"), "sightings"
    )
    usable = cleaning.derive_columns(deduplicated.filter("usable"), settings)
    postings = taxonomy.classify_titles(usable, inputs.load_taxonomy(spark, data_dir))
    audit = quality.cleaning_audit(
        raw, deduplicated, postings, settings.min_country_rows
    )
    return inputs.export_csv_table(audit, out_dir, "cleaning_audit")


def validate_clean_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the clean table and validate the output against the invariants analyses rely on."""
    return quality.validate_clean_postings(
        clean_postings(spark, data_dir, settings, out_dir)
    )


def data_quality(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Report how much clean data is usable for time series, pay analysis and confident labels."""
    return quality.data_quality(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def dataset_stats(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Summarise the size, date range, median pay and coverage of the clean table."""
    return dynamics.dataset_stats(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def exclusion_flags(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Count the postings each quality flag excludes from time series or pay analysis."""
    return quality.exclusion_flags(inputs.load_postings(spark, data_dir, settings))


def collection_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Find intervals with no scraped data, to help identify outage days."""
    return quality.collection_gaps(inputs.load_postings(spark, data_dir, settings))


def detect_collection_window(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify each scrape day by volume alone, and export the calendar used for cleaning."""
    days = collection_window.classify_collection_days(
        inputs.load_postings(spark, data_dir, settings)
    )
    materialised_df = materialise(days, "judged-days")
    path = f"{inputs.resolve_output_folder(spark, out_dir)}/{inputs.CALENDAR}"
    export_json(collection_window.calendar(materialised_df), path)
    return materialised_df


def raw_pay_profile(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Profile raw pay fields with approximate upper quantiles, to help set plausible ranges."""
    return sketches.raw_pay_profile(read_table(spark, data_dir, "postings"))


def category_tier_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Cross-tabulate posting counts by category and rule tier."""
    return categories.category_tier_crosstab(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def category_tier_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Count postings overall, by category, by tier and by both, for a treemap."""
    return categories.category_tier_rollup(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def taxonomy_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a sample of classified titles from each tier, checked against their anchor terms."""
    postings = inputs.load_classified_postings(spark, data_dir, settings)
    anchors = read_table(spark, data_dir, "category_anchors")
    sample = taxonomy.taxonomy_validation(postings, anchors, settings.seed)
    return inputs.export_csv_table(sample, out_dir, "taxonomy_validation")


def taxonomy_precision(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Measure agreement between categories and their anchor terms over all classified postings."""
    postings = inputs.load_classified_postings(spark, data_dir, settings)
    return taxonomy.taxonomy_precision(
        postings, read_table(spark, data_dir, "category_anchors")
    )


def rule_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Count the titles each rule phrase matches and how often another rule takes precedence."""
    postings = inputs.load_postings(spark, data_dir, settings)
    return taxonomy.rule_coverage(
        postings, read_table(spark, data_dir, "category_rules")
    )


def unmatched_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """List frequent keywords in unclassified titles as candidates for new rules."""
    postings = inputs.load_classified_postings(spark, data_dir, settings)
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.unmatched_keywords(postings, stop_words, settings.min_keyword_rows)
