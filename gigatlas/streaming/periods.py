"""Daily and weekly market metrics, published once when the watermark passes the end of a period.

Accepted postings are aggregated in event-time windows. The state holds the additive counts from
:mod:`~gigatlas.operators.dynamics` rather than postings, so medians and distinct counts stay exact
without collecting a whole period in one task. When the watermark passes a window, Spark emits its
counts and evicts them from the state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigatlas.functions import populations
from gigatlas.operators import cleaning, dynamics
from gigatlas.operators.frames import union_by_name
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.settings import Settings
from gigatlas.sources.scratch import materialise
from gigatlas.sources.versioned import VersionedTable
from gigatlas.streaming import arrivals, recent

# Window duration and start offset per grain. Offsets are relative to the Unix epoch, a Thursday.
_WINDOWS = {"daily": ("1 day", "0 days"), "weekly": ("7 days", "4 days")}
_PUBLISHED = """
    grain string, period string, closed_by int, postings bigint, pct_hourly double,
    pct_pay_disclosed double, median_hourly double, median_budget double, n_countries bigint,
    n_categories bigint, days_covered bigint, postings_per_day double
"""


def _closed_periods_table(spark: SparkSession, folder: str) -> VersionedTable:
    return arrivals.stream_table(spark, f"{folder}/closed_periods")


def _window_counts(postings: DataFrame) -> DataFrame:
    return union_by_name(
        dynamics.windowed_counts(
            postings, F.window(recent.EVENT_TIME, duration, startTime=offset)
        )
        .drop("window")
        .withColumn("grain", F.lit(grain))
        for grain, (duration, offset) in _WINDOWS.items()
    )


def _figures(closed_counts: DataFrame, batch_no: int | None) -> DataFrame:
    labels = (
        F.when(F.col("grain") == grain, dynamics.PERIOD_LABELS[grain]("post_date"))
        for grain in _WINDOWS
    )
    metrics = dynamics.period_figures(
        closed_counts.withColumn("period", F.coalesce(*labels))
    )
    return metrics.select(
        *dynamics.PERIOD_KEYS,
        F.lit(batch_no).cast("int").alias("closed_by"),
        *metrics.drop(*dynamics.PERIOD_KEYS).columns,
    )


def publish_closed_periods(
    deliveries: DataFrame,
    folder: str,
    taxonomy: Taxonomy,
    settings: Settings,
    horizon: timedelta = recent.DEFAULT_HORIZON,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each UTC day and Monday-to-Sunday week to :func:`closed_periods` once it closes.

    A period closes when the watermark of
    :func:`~gigatlas.streaming.recent.deduplicate_within_watermark` reaches its end. Only reliable
    postings accepted by that step are counted; late postings are excluded from all periods.
    """

    def prepare_postings(df: DataFrame) -> DataFrame:
        postings = classify_titles(cleaning.derive_columns(df, settings), taxonomy)
        return postings.select(
            "seq", "batch_no", "link", "published_at", *dynamics.COUNTED
        )

    def close_periods(accepted: DataFrame, batch_no: int | None) -> None:
        def publish(batch_df: DataFrame, batch_label: str) -> None:
            # Filter in the sink; otherwise Spark would push the predicate below the watermark.
            closed = materialise(
                batch_df.filter(populations.is_reliable()), "closed-counts"
            )
            if not closed.isEmpty():
                _closed_periods_table(batch_df.sparkSession, folder).upsert(
                    _figures(closed, batch_no), batch_label
                )

        arrivals.start(
            _window_counts(accepted), f"{folder}/open_periods", publish
        ).awaitTermination()

    return recent.deduplicate_within_watermark(
        deliveries, folder, horizon, every, prepare_postings, close_periods
    )


def closed_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published periods; ``closed_by`` is the ``batch_no`` of the closing delivery."""
    table = _closed_periods_table(spark, folder)
    return table.read() if table.exists() else spark.createDataFrame([], _PUBLISHED)
