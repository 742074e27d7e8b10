"""Jobs that analyse hourly rates and demand share by client country."""

from pyspark.sql import DataFrame, SparkSession

from gigatlas.operators import geography, volume
from gigatlas.plans import inputs
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources.scratch import materialise
from gigatlas.sources.tables import read_table


def _load_country_rates(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    postings = inputs.load_postings(spark, data_dir, settings)
    return geography.country_rates(postings, settings.min_country_rows)


def country_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export offered hourly rates by client country, compared with the global median."""
    return inputs.export_csv_table(
        _load_country_rates(spark, data_dir, settings), out_dir, "country_rates"
    )


def country_rate_codes(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Join country rates to three-letter codes for a world map, flagging unmatched countries."""
    codes = read_table(spark, data_dir, "country_codes")
    return geography.country_rate_codes(
        _load_country_rates(spark, data_dir, settings), codes
    )


def top_countries(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Rank client countries by median hourly rate, alongside the overall market median."""
    postings = inputs.load_postings(spark, data_dir, settings)
    return geography.top_countries(postings, settings.min_country_rows)


def country_kruskal(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Run a Kruskal-Wallis test for differences in offered hourly rates across client countries."""
    postings = inputs.load_postings(spark, data_dir, settings)
    return geography.country_kruskal(postings, settings.min_country_rows)


def rate_dispersion(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return the highest- and lowest-paying countries and the ratio of their rates."""
    postings = inputs.load_postings(spark, data_dir, settings)
    return geography.rate_dispersion(postings, settings.min_country_rows)


def market_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return the top 20 countries by demand, with their individual and cumulative shares."""
    return geography.market_concentration(
        inputs.load_postings(spark, data_dir, settings)
    )


def concentration_index(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Measure demand concentration across countries, overall and for hourly work."""
    return geography.concentration_index(
        inputs.load_postings(spark, data_dir, settings)
    )


def remote_landscape(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise remote demand in one row, and export the underlying posting activity by hour."""
    segments = read_table(spark, data_dir, "category_segments")
    pay_columns = ("is_hourly", "pay_analysable", "hourly_mid")
    postings = inputs.load_classified_postings(spark, data_dir, settings).select(
        "country", "category", "post_hour", "ts_reliable", *pay_columns
    )
    materialised_df = materialise(postings, "landscape")
    inputs.export_csv_table(
        volume.hourly_activity(materialised_df), out_dir, "hourly_activity"
    )
    return geography.remote_landscape(
        materialised_df, segments, settings.min_country_rows
    )
