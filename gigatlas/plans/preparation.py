"""Jobs that build the clean table from raw postings, end to end or one step at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import cleaning, keywords
from gigatlas.operators.taxonomy import Taxonomy
from gigatlas.plans import inputs
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources import clean_table, origins, scrapes
from gigatlas.sources.exports import export_csv, export_parquet
from gigatlas.sources.scratch import materialise, new_scratch_path
from gigatlas.sources.tables import read_table


def ingest_scrape_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Land the scraper's CSV files and write them to Parquet, quarantining over-long records."""
    folder = inputs.resolve_output_folder(spark, out_dir)
    scrapes.land_files(read_table(spark, data_dir, "scrape_files"), f"{folder}/landing")
    records = scrapes.read_landed_files(spark, f"{folder}/landing")
    export_parquet(scrapes.get_quarantined_records(records), f"{folder}/quarantine")
    return export_parquet(
        scrapes.get_accepted_records(records), f"{folder}/raw_postings"
    )


def dedupe_postings(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Deduplicate by link, keeping the first record so re-scrapes are not double-counted."""
    return cleaning.dedupe_postings_with_counts(read_table(spark, data_dir, "postings"))


def usable_postings(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return deduplicated postings that have a title and a parseable publication timestamp."""
    usable_df = inputs.sightings(spark, data_dir).filter("usable")
    return usable_df.select("seq", "link", "title", "published_at")


def posting_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return each posting's UTC calendar fields and its backfill, outage and partial-day flags."""
    return inputs.load_postings(spark, data_dir, settings).select(
        "seq",
        "post_date",
        "post_week",
        "post_month",
        "post_dow",
        "post_dow_num",
        "post_hour",
        "is_weekend",
        "in_collection_window",
        "is_partial_day",
        "is_outage_day",
        "ts_reliable",
    )


def normalise_titles(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return Unicode-normalised titles without HTML entities, emoji or extra whitespace."""
    postings = inputs.load_postings(spark, data_dir, settings)
    return postings.select("seq", "title_clean", "title_lower", "title_word_count")


def normalise_countries(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Standardise client country names and group rare countries into one bucket."""
    countries = inputs.load_postings(spark, data_dir, settings).select("seq", "country")
    materialised_df = materialise(countries, "countries")
    bucketed_df = cleaning.bucket_rare_countries(
        materialised_df, settings.min_country_rows
    )
    return bucketed_df.select("seq", "country", "country_grouped")


def pay_flags(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return each posting's pay type and amount, with flags for undisclosed and implausible pay."""
    return inputs.load_postings(spark, data_dir, settings).select(
        "seq",
        "is_hourly",
        "pay_type",
        "hourly_low",
        "hourly_high",
        "hourly_mid",
        "hourly_band_width",
        "budget",
        "pay_value",
        "pay_disclosed",
        "pay_analysable",
        "hourly_implausible",
        "budget_extreme",
    )


def classify_titles(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return each posting's category and the tier of the rule that assigned it."""
    return inputs.load_classified_postings(spark, data_dir, settings).select(
        "seq", "category", "category_tier"
    )


def title_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Extract the distinct keywords of each title, as used in the pay analysis."""
    postings = inputs.load_postings(spark, data_dir, settings)
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.title_keywords(postings, stop_words).select("seq", "keyword")


def _build_clean_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    taxonomy: Taxonomy | None = None,
) -> DataFrame:
    taxonomy = taxonomy or inputs.load_taxonomy(spark, data_dir)
    return cleaning.clean_postings(
        inputs.sightings(spark, data_dir), taxonomy, settings
    )


def clean_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the flagged and classified table used by every analysis, and read it back."""
    path = f"{inputs.resolve_output_folder(spark, out_dir)}/{inputs.CLEAN_TABLE}"
    fingerprint = inputs.clean_table_fingerprint(spark, data_dir, settings)
    clean_df = clean_table.write_clean_table(
        _build_clean_postings(spark, data_dir, settings), path, settings
    )
    origins.record(spark, path, fingerprint)
    return clean_df


def reclassify_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the clean table using only the fallback rules, then reclassify it with all rules.

    Return each posting's previous and new labels, and whether they changed.
    """
    path = f"{inputs.resolve_output_folder(spark, out_dir)}/{inputs.CLEAN_TABLE}"
    rules = read_table(spark, data_dir, "category_rules")
    fallback_taxonomy = Taxonomy.from_rules(rules.filter("tier = 'fallback'"))
    clean_table.write_clean_table(
        _build_clean_postings(spark, data_dir, settings, fallback_taxonomy),
        path,
        settings,
    )
    changed_df = clean_table.reclassify(
        spark, path, Taxonomy.from_rules(rules), settings
    )
    previous_labels = changed_df.select("seq", "previous_category", "previous_tier")
    updated_df = clean_table.read_clean_table(spark, path)
    return updated_df.join(previous_labels, "seq", "left").selectExpr(
        "seq",
        "link",
        "coalesce(previous_category, category) AS previous_category",
        "coalesce(previous_tier, category_tier) AS previous_tier",
        "category",
        "category_tier",
        "previous_tier IS NOT NULL AS changed",
    )


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all clean columns as gzip CSV and read back those most prone to round-trip errors."""
    path = f"{inputs.resolve_output_folder(spark, out_dir)}/{inputs.CLEAN_TABLE}_csv"
    return export_csv(
        _build_clean_postings(spark, data_dir, settings), path, compression="gzip"
    ).select(
        "seq",
        "title",
        "title_clean",
        "link",
        "published_at",
        "post_date",
        "ts_reliable",
        "country",
        "hourly_mid",
        "budget",
        "category",
    )


def _summarise_load(
    postings: DataFrame, start_kind: str, loaded_from: str
) -> DataFrame:
    labels = F.lit(start_kind).alias("start_kind"), F.lit(loaded_from).alias(
        "loaded_from"
    )
    return postings.groupBy(*labels, "category").agg(
        F.count("*").alias("postings"),
        F.count_if("ts_reliable").alias("reliable"),
        F.count_if("pay_analysable").alias("analysable"),
        F.max("published_at").alias("last_published_at"),
    )


def load_clean_postings(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Run a cold-start load from CSV and a warm-start load from the clean table; summarise both."""
    folder = new_scratch_path(spark, "consumer")
    table_path = f"{folder}/{inputs.CLEAN_TABLE}"
    landing_path = f"{folder}/landing"
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    scrapes.land_files(read_table(spark, data_dir, "scrape_files"), landing_path)

    load = partial(
        clean_table.load_clean_postings,
        spark,
        table_path,
        landing_path,
        taxonomy,
        settings,
    )
    cold_df, cold_source = load()
    clean_table.write_clean_table(cold_df, table_path, settings)
    warm_df, warm_source = load()
    return _summarise_load(cold_df, "cold", cold_source).union(
        _summarise_load(warm_df, "warm", warm_source)
    )
