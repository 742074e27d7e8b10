"""Incremental jobs that update stored tables from re-scrape deliveries and streams.

Each job resumes where it left off when rerun with the same ``out_dir``.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.plans import inputs
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources import search_index
from gigatlas.sources.tables import read_table
from gigatlas.streaming import (
    arrivals,
    clean,
    deliveries,
    enrichment,
    matches,
    monitor,
    periods,
    recent,
)


def _read_scrapes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "postings"), read_table(
        spark, data_dir, "rescrapes"
    )


def _iter_deliveries(
    spark: SparkSession, data_dir: str
) -> Iterator[deliveries.Delivery]:
    return deliveries.in_order(*_read_scrapes(spark, data_dir))


def merge_rescrapes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge re-scrape deliveries into the stored clean table, skipping duplicate postings."""
    folder = inputs.resolve_output_folder(spark, out_dir)
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    for delivery in _iter_deliveries(spark, data_dir):
        deliveries.merge_delivery(folder, delivery, taxonomy, settings)
    merged_df = deliveries.merged_table(spark, folder).read()
    return merged_df.select(
        "origin",
        "seq",
        "link",
        "title_clean",
        "published_at",
        "ts_reliable",
        "country",
        "country_grouped",
        "pay_type",
        "pay_value",
        "category",
    )


def upsert_latest_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each posting as re-scrapes update titles, pay and dates."""
    folder = inputs.resolve_output_folder(spark, out_dir)
    for delivery in _iter_deliveries(spark, data_dir):
        deliveries.upsert_delivery(folder, delivery)
    latest_df = deliveries.latest_table(spark, folder).read()
    return latest_df.select(
        "link",
        "origin",
        "title_clean",
        "published_at",
        "first_published_at",
        "pay_type",
        "pay_value",
        "sightings",
    )


def refresh_market_dynamics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored daily, weekly and monthly feed after each delivery."""
    folder = inputs.resolve_output_folder(spark, out_dir)
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    for delivery in _iter_deliveries(spark, data_dir):
        deliveries.refresh_feed(folder, delivery, taxonomy, settings)
    return deliveries.feed_table(spark, folder).read()


def extend_search_index(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Append new postings to the stored index without refitting, and return their term weights."""
    folder = inputs.resolve_output_folder(spark, out_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    initial_delivery, *later_deliveries = _iter_deliveries(spark, data_dir)
    index = deliveries.open_index(folder, initial_delivery, stop_words, settings)
    for delivery in later_deliveries:
        index = deliveries.index_delivery(folder, delivery, index, settings)
    new_weights = index.term_weights().filter(F.col("part") != initial_delivery.label)
    return new_weights.select("seq", "term", "weight")


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None, job: str
) -> tuple[DataFrame, str]:
    """Replay a stored table as a stream, and return it with the job's state folder."""
    folder = f"{inputs.resolve_output_folder(spark, out_dir)}/{job}"
    return (
        arrivals.replay_as_stream(
            read_table(spark, data_dir, table), f"{folder}/arrivals"
        ),
        folder,
    )


def stream_clean_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean, classify and deduplicate the postings stream into an incrementally updated table."""
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    raw_df, folder = _replay_table(spark, data_dir, "postings", out_dir, "clean_stream")
    clean.maintain_clean_table(raw_df, folder, taxonomy, settings).awaitTermination()
    return clean.read_clean_postings(spark, folder).select(
        "seq",
        "link",
        "title_clean",
        "published_at",
        "post_date",
        "ts_reliable",
        "country",
        "pay_type",
        "pay_value",
        "pay_disclosed",
        "pay_analysable",
        "category",
        "category_tier",
    )


def stream_market_dynamics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the dashboard's daily feed from the raw postings stream."""
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    raw_df, folder = _replay_table(spark, data_dir, "postings", out_dir, "feed_stream")
    clean.maintain_daily_feed(raw_df, folder, taxonomy, settings).awaitTermination()
    return clean.daily_feed(spark, folder)


def stream_collection_monitor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Monitor the raw postings stream for volume drops, duplicates and missing fields."""
    raw_df, folder = _replay_table(
        spark, data_dir, "postings", out_dir, "monitor_stream"
    )
    monitor.watch_collection(raw_df, folder).awaitTermination()
    return monitor.read_collection_monitor(spark, folder)


def stream_search_matches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the top matches for each saved search from the re-scrape stream."""
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    raw_df, folder = _replay_table(
        spark, data_dir, "rescrapes", out_dir, "match_stream"
    )
    if search_index.has_vocabulary(spark, folder):
        vocabulary = search_index.load_vocabulary(spark, folder)
    else:
        postings = inputs.load_postings(spark, data_dir, settings)
        stop_words = read_table(spark, data_dir, "stop_words")
        vocabulary = search_index.store_vocabulary(
            postings, stop_words, folder, settings.max_terms
        )
    matches.maintain_search_matches(
        raw_df, folder, requests, vocabulary, taxonomy
    ).awaitTermination()
    return matches.read_search_matches(spark, folder)


def stream_enrich_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Enrich the re-scrape stream with each posting's country group and its pay statistics."""
    raw_df, folder = _replay_table(
        spark, data_dir, "rescrapes", out_dir, "enriching_stream"
    )
    if not enrichment.has_reference_stats(spark, folder):
        enrichment.store_reference_stats(
            inputs.load_postings(spark, data_dir, settings), folder, settings
        )
    enrichment.enrich_postings(raw_df, folder, settings).awaitTermination()
    return enrichment.read_enriched_postings(spark, folder)


def _replay_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None, job: str
) -> tuple[DataFrame, str]:
    """Replay all deliveries as a stream, and return it with the job's state folder."""
    folder = f"{inputs.resolve_output_folder(spark, out_dir)}/{job}"
    deliveries.land(*_read_scrapes(spark, data_dir), f"{folder}/arrivals")
    return arrivals.read_deliveries(spark, f"{folder}/arrivals"), folder


def stream_bounded_dedupe(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
    horizon: timedelta = recent.DEFAULT_HORIZON,
) -> DataFrame:
    """Deduplicate the deliveries by link within the watermark, and return each row's status."""
    raw_df, folder = _replay_deliveries(spark, data_dir, out_dir, "recent_stream")
    recent.deduplicate_within_watermark(raw_df, folder, horizon).awaitTermination()
    origin_expr = "if(batch_no IS NULL, 'postings', 'rescrapes') AS origin"
    outcomes = recent.row_outcomes(
        arrivals.read_stored_rows(spark, f"{folder}/arrivals"), folder
    )
    return outcomes.selectExpr(origin_expr, "seq", "link", "published_at", "status")


def stream_closed_periods(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
    horizon: timedelta = recent.DEFAULT_HORIZON,
) -> DataFrame:
    """Publish final daily and weekly aggregates once the watermark passes each period's end."""
    taxonomy = inputs.load_taxonomy(spark, data_dir)
    raw_df, folder = _replay_deliveries(spark, data_dir, out_dir, "period_stream")
    periods.publish_closed_periods(
        raw_df, folder, taxonomy, settings, horizon
    ).awaitTermination()
    return periods.closed_periods(spark, folder)
