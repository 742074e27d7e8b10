"""Market analysis over time and by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import categories, dynamics, sketches, trends, volume
from gigatlas.plans import inputs
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources.exports import export_parquet
from gigatlas.sources.tables import read_table


def market_dynamics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the dashboard feed: volume, pay and composition by day, week and month."""
    feed = dynamics.market_dynamics(
        inputs.load_classified_postings(spark, data_dir, settings)
    )
    return inputs.export_csv_tables_by(
        feed, out_dir, "market_dynamics", "grain", dynamics.GRAINS, F.col("period")
    )


def sketched_market_dynamics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Write compact daily summaries and roll them up into approximate metrics per period."""
    summaries = sketches.daily_summaries(
        inputs.load_postings(spark, data_dir, settings)
    )
    path = f"{inputs.resolve_output_folder(spark, out_dir)}/daily_summaries"
    return sketches.dynamics_from_summaries(export_parquet(summaries, path))


def market_overview(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Summarise daily volume, weekend drop, pay mix and pay mix stability in one row."""
    return volume.market_overview(inputs.load_postings(spark, data_dir, settings))


def raw_vs_reliable_volume(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compare daily volume with and without unreliable days to expose backfill and outages."""
    return volume.raw_vs_reliable_volume(
        inputs.load_postings(spark, data_dir, settings)
    )


def weekly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return weekly volume and composition with the week-over-week change."""
    return volume.weekly_trend(inputs.load_postings(spark, data_dir, settings))


def seasonality(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute the day-of-week seasonality of daily volume."""
    return volume.seasonality(inputs.load_postings(spark, data_dir, settings))


def weekday_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute box plot statistics of daily volume for each day of the week."""
    return volume.weekday_distribution(inputs.load_postings(spark, data_dir, settings))


def hourly_activity(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return posting volume by hour of day, with the peak and trough hours."""
    return volume.hourly_activity(inputs.load_postings(spark, data_dir, settings))


def category_summary(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Summarise volume, pay mix, mean hourly rate and classification confidence by category."""
    return categories.summarise_categories(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def category_mix(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return the top ten categories by posting volume."""
    return categories.category_mix(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def segment_shares(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute the market share of each category segment, such as creative or technical work."""
    segments = read_table(spark, data_dir, "category_segments")
    return categories.segment_shares(
        inputs.load_classified_postings(spark, data_dir, settings), segments
    )


def daily_category_share(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute each category's daily share of postings."""
    return trends.daily_category_share(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def category_demand(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compare each category's postings per day in the last week with the preceding period."""
    return trends.category_demand(daily_category_share(spark, data_dir, settings))


def category_mix_shift(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute the change in category mix between the first and second half of the postings."""
    return trends.category_mix_shift(daily_category_share(spark, data_dir, settings))


def category_momentum(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each category's daily shares and the trend fitted to them."""
    shares = daily_category_share(spark, data_dir, settings)
    exported_shares = inputs.export_csv_table(shares, out_dir, "daily_category_share")
    momentum = trends.category_momentum(
        exported_shares, settings.min_category_rows, settings.fdr_alpha
    )
    return inputs.export_csv_table(momentum, out_dir, "category_momentum")


def emerging_categories(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return categories with a significantly rising or falling share, fastest-changing first."""
    shares = daily_category_share(spark, data_dir, settings)
    momentum = trends.category_momentum(
        shares, settings.min_category_rows, settings.fdr_alpha
    )
    return trends.emerging_categories(momentum)


def category_projection(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Extrapolate each category's share trend by 30 days and flag whether the fit is reliable."""
    shares = daily_category_share(spark, data_dir, settings)
    return trends.category_projection(shares, settings.min_category_rows)
