"""Incrementally maintain a clean table and a daily feed from a stream of raw postings.

The table holds the row with the lowest ``seq`` seen for each link. When a lower one arrives,
however late, it replaces the stored posting, which is then retracted from the feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigatlas import schemas
from gigatlas.functions import populations
from gigatlas.operators import cleaning, dynamics
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.settings import Settings
from gigatlas.sources import buckets
from gigatlas.sources.scratch import materialise
from gigatlas.sources.versioned import VersionedTable
from gigatlas.streaming import arrivals

# The country bucket depends on all other rows, so readers add it with bucket_rare_countries.
COLUMNS = [name for name in schemas.CLEAN if name != "country_grouped"]


def _deduplicated_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    return arrivals.stream_table(
        spark, f"{job_dir}/sightings", ["link"], bucket_by=["link"]
    )


def _daily_feed_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    return arrivals.stream_table(spark, f"{job_dir}/daily_feed")


def _select_upserts(
    batch_df: DataFrame, deduplicated: DataFrame, postings_table: VersionedTable
) -> DataFrame:
    """Return the deduplicated rows with a new link or a lower ``seq`` than the stored row.

    Updates are flagged in ``replaces``. Unusable rows are included, because they can also replace a
    stored posting.
    """
    deduplicated = postings_table.arrange(deduplicated)
    if not postings_table.exists():
        return deduplicated.withColumn("replaces", F.lit(False))
    probe_columns = buckets.probe_columns(["link"])
    existing = postings_table.lookup(batch_df, exact=False).select(
        *probe_columns, F.col("seq").alias("stored_seq")
    )
    return (
        deduplicated.join(existing, buckets.probe_join_condition(["link"]), "left")
        .filter("stored_seq IS NULL OR seq < stored_seq")
        .select(*deduplicated.columns, F.expr("stored_seq IS NOT NULL AS replaces"))
    )


def _derive_clean_columns(
    postings: DataFrame, columns: Sequence[str], taxonomy: Taxonomy, settings: Settings
) -> DataFrame:
    """Clean and classify postings, selecting ``columns`` plus ``seq``, ``link`` and ``usable``."""
    cleaned = classify_titles(cleaning.derive_columns(postings, settings), taxonomy)
    return cleaned.select(*dict.fromkeys([*columns, "seq", "link", "usable"]))


def maintain_clean_table(
    raw: DataFrame,
    job_dir: str,
    taxonomy: Taxonomy,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate, clean, classify and upsert incoming postings for :func:`read_clean_postings`."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        postings_table = _deduplicated_table(batch_df.sparkSession, job_dir)
        if not postings_table.has(label):
            upserts = _select_upserts(
                batch_df, cleaning.dedupe_and_parse_postings(batch_df), postings_table
            )
            output_columns = [*COLUMNS, "usable", "replaces", buckets.KEY_HASH_COLUMN]
            postings_table.upsert(
                _derive_clean_columns(upserts, output_columns, taxonomy, settings),
                label,
            )

    return arrivals.start(raw, job_dir, process_batch, every)


def read_clean_postings(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the clean postings as of the last completed batch."""
    return (
        _deduplicated_table(spark, job_dir).read().filter("usable").selectExpr(*COLUMNS)
    )


def _daily_count_deltas(postings_table: VersionedTable, label: str) -> DataFrame:
    """Compute a batch's changes to the daily counts, retracting the postings it replaced."""
    changes = postings_table.committed(label).withColumn("sign", F.lit(1))
    previous_version = postings_table.before(label)
    if previous_version.exists():
        replaced = previous_version.lookup(changes.filter("replaces"))
        changes = changes.unionByName(replaced.withColumn("sign", F.lit(-1)))
    return dynamics.daily_counts(
        changes.filter(F.col("usable") & populations.is_reliable()), F.col("sign")
    )


def _recompute_feed(
    feed_table: VersionedTable, counts_table: VersionedTable, label: str
) -> DataFrame:
    """Return the feed with a batch's dates recomputed, dropping dates with no postings left."""
    affected_dates = counts_table.committed(label).select("post_date").distinct()
    net_counts = dynamics.net_counts(
        counts_table.read().join(affected_dates, "post_date", "left_semi")
    )
    daily_stats = dynamics.period_figures(
        materialise(net_counts, "daily-counts"), ["post_date"]
    )
    daily_stats = daily_stats.drop("days_covered", "postings_per_day")
    if not feed_table.exists():
        return daily_stats
    return daily_stats.unionByName(
        feed_table.read().join(affected_dates, "post_date", "left_anti")
    )


def maintain_daily_feed(
    raw: DataFrame,
    job_dir: str,
    taxonomy: Taxonomy,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact daily volume, pay and composition statistics for :func:`daily_feed`."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        counts_table = arrivals.stream_table(spark, f"{job_dir}/daily_counts")
        feed_table = _daily_feed_table(spark, job_dir)
        postings_table = _deduplicated_table(spark, job_dir)
        if not postings_table.has(label):
            # The counted columns are narrower than a raw row, so derive them before the shuffle.
            deduplicated = _derive_clean_columns(
                cleaning.dedupe_and_parse_postings(batch_df),
                dynamics.COUNTED,
                taxonomy,
                settings,
            )
            postings_table.upsert(
                _select_upserts(batch_df, deduplicated, postings_table), label
            )
        counts_table.upsert(_daily_count_deltas(postings_table, label), label)
        feed_table.replace(_recompute_feed(feed_table, counts_table, label), label)

    return arrivals.start(raw, job_dir, process_batch, every)


def daily_feed(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the daily feed, one row per reliable day, as of the last completed batch."""
    return _daily_feed_table(spark, job_dir).read()
