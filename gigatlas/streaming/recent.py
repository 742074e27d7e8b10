"""Streaming deduplication by link, with state bounded by a watermark.

Spark's ``dropDuplicatesWithinWatermark`` manages the link state. On its own it would silently drop
late rows and keep an arbitrary row per link, so each delivery is validated first. Late and invalid
rows are quarantined, and the first remaining row for each link is passed on.

Validation also writes a heartbeat stream with each delivery's maximum event time, so duplicates
advance the watermark too. Spark only applies a new watermark at the end of the next micro-batch,
so each delivery emits two heartbeats to evict expired state before the next delivery is processed.

The first delivery may be a large backfill. There is no earlier state to deduplicate it against, so
rows that would expire before the next delivery are accepted without entering the state store.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gigatlas.operators import cleaning
from gigatlas.operators.frames import union_by_name
from gigatlas.sources import folders
from gigatlas.sources.exports import export_parquet
from gigatlas.sources.scratch import materialise
from gigatlas.streaming import arrivals

DEFAULT_HORIZON = timedelta(hours=48)
EVENT_TIME = "event_time"

# The initial watermark is the Unix epoch, so pre-1970 rows would always be late. Shift event time
# forward by five 400-year Gregorian cycles, which preserves day boundaries and weekdays.
_EVENT_TIME_OFFSET = timedelta(days=5 * 146_097)
_WATERMARK_SCHEMA = "latest bigint, horizon bigint"

BatchCallback = Callable[[DataFrame, int | None], None]


@dataclass(frozen=True)
class _FeedState:
    """Persisted state of one feed. Each delivery is processed as one step; times are in seconds."""

    spark: SparkSession
    folder: str
    horizon: int

    def steps(self) -> list[str]:
        """Return the started steps in order. Only the last one may be incomplete."""
        return folders.children(self.spark, f"{self.folder}/quarantine")

    def _latest_before(self, step: str) -> int | None:
        prior_steps = [other for other in self.steps() if other < step]
        if not prior_steps:
            return None
        heartbeat = (
            self.spark.read.schema(_WATERMARK_SCHEMA)
            .parquet(f"{self.folder}/clock/{prior_steps[-1]}")
            .first()
        )
        if heartbeat.horizon != self.horizon:
            raise ValueError(
                f"the feed at {self.folder} has a horizon of {heartbeat.horizon} seconds"
            )
        return heartbeat.latest

    def _stream(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(f"{self.folder}/{path}")

    def _watermarked(self, rows: DataFrame) -> DataFrame:
        """Union the stream with heartbeat rows (event time only) and apply the watermark."""
        reader = self.spark.readStream.schema(_WATERMARK_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        combined = union_by_name(
            [
                rows.withColumn(EVENT_TIME, F.unix_seconds("published_at")),
                reader.parquet(f"{self.folder}/clock/*").selectExpr(
                    f"latest AS {EVENT_TIME}"
                ),
            ]
        )
        shifted_time = F.timestamp_seconds(
            F.col(EVENT_TIME) + int(_EVENT_TIME_OFFSET.total_seconds())
        )
        shifted = combined.withColumn(EVENT_TIME, shifted_time)
        return shifted.withWatermark(EVENT_TIME, f"{self.horizon} seconds")

    def take(
        self,
        delivery: DataFrame,
        step: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Process or resume a delivery and return the stream of all rows accepted so far."""
        prev_max_seconds = self._latest_before(step)
        prev_max_time = F.lit(prev_max_seconds).cast("bigint")
        event_time = F.unix_seconds("published_at")
        is_late = event_time <= prev_max_time - self.horizon
        reason = F.when(~cleaning.is_valid_posting(), "unsound").when(is_late, "late")
        validated = (
            cleaning.parse_timestamps(delivery)
            .withColumn("reason", reason)
            .drop("usable")
        )
        on_time = validated.filter("reason IS NULL").drop("reason")
        candidates = transform(cleaning.dedupe_by_link(on_time, delivery))
        max_time = F.lit(
            on_time.agg(F.greatest(F.max(event_time), prev_max_time)).first()[0]
        ).cast("bigint")
        is_history = F.lit(prev_max_seconds is None) & (
            event_time + self.horizon <= max_time - self.horizon
        )
        staged = candidates.withColumn("_is_history", is_history)

        staging_path = f"{self.folder}/admitted/{step}"
        heartbeat_path = f"{self.folder}/clock/{step}"
        is_new = not folders.is_complete(self.spark, heartbeat_path)
        if is_new:
            export_parquet(
                validated.filter("reason IS NOT NULL"),
                f"{self.folder}/quarantine/{step}",
            )
            export_parquet(staged, staging_path)
            heartbeat_columns = max_time.alias("latest"), F.expr(
                f"{self.horizon}L AS horizon"
            )
            heartbeats = self.spark.range(2, numPartitions=1).select(*heartbeat_columns)
            export_parquet(heartbeats, heartbeat_path, options={"maxRecordsPerFile": 1})

        stream = self._stream("admitted/*", staged.schema)
        current = self._watermarked(stream.filter("_is_history IS NOT TRUE"))
        deduped = current.dropDuplicatesWithinWatermark(["link"]).filter(
            "link IS NOT NULL"
        )
        accepted = union_by_name([deduped, stream.filter("_is_history")]).select(
            *candidates.columns
        )
        arrivals.append_to(
            accepted, f"{self.folder}/kept", f"{self.folder}/links"
        ).awaitTermination()
        if is_new:
            folders.delete_path(self.spark, staging_path)
        return self._watermarked(self._stream("kept", candidates.schema))


def deduplicate_within_watermark(
    deliveries: DataFrame,
    folder: str,
    horizon: timedelta = DEFAULT_HORIZON,
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    on_delivery: BatchCallback = lambda accepted, batch_no: None,
) -> StreamingQuery:
    """Deduplicate incoming deliveries by link, quarantining late and invalid rows.

    Read the results with :func:`read_accepted_rows` and :func:`read_quarantined_rows`.

    A delivery's watermark is the maximum event time of valid rows in earlier deliveries minus
    ``horizon``; rows at or before it are late. Once a row is accepted, later rows with the same
    link are duplicates until the watermark is one horizon past it. The horizon cannot change once
    a feed has started.

    Deliveries in the same micro-batch are processed in ``batch_no`` order, nulls first.
    ``transform`` can derive the columns to store. ``on_delivery`` is called after each delivery
    with the stream of accepted rows, which carries the watermark on ``event_time``, and the
    delivery's ``batch_no``.
    """
    if horizon < timedelta(0) or horizon.microseconds:
        raise ValueError(
            f"a horizon must be whole seconds and not negative, not {horizon}"
        )
    state = _FeedState(deliveries.sparkSession, folder, int(horizon.total_seconds()))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_numbers = (
            batch_df.select("batch_no").distinct().orderBy("batch_no").collect()
        )
        rows = (
            materialise(batch_df, "deliveries") if len(batch_numbers) > 1 else batch_df
        )
        last_started_step = max(state.steps(), default="")
        for index, (batch_no,) in enumerate(batch_numbers):
            step = f"{arrivals.parse_batch_number(batch_label):010d}-{index:06d}"
            if step >= last_started_step:
                delivery = rows.filter(F.col("batch_no").eqNullSafe(batch_no))
                on_delivery(state.take(delivery, step, transform), batch_no)

    return arrivals.start(deliveries, folder, process_batch, every)


def read_accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted rows, with their raw columns and ``published_at``."""
    return arrivals.read_stored_rows(spark, f"{folder}/kept", "published_at timestamp")


def read_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined rows, with a ``reason`` of ``unsound`` (invalid) or ``late``."""
    extra_columns = "published_at timestamp, reason string"
    return arrivals.read_stored_rows(spark, f"{folder}/quarantine", extra_columns)


def row_outcomes(ingested: DataFrame, folder: str) -> DataFrame:
    """Add ``published_at`` and the processing ``status`` to each row ingested by a feed."""
    spark = ingested.sparkSession
    join_key = "struct(batch_no, seq) AS row"
    accepted = read_accepted_rows(spark, folder).selectExpr(
        join_key, "'kept' AS status"
    )
    statuses = accepted.union(
        read_quarantined_rows(spark, folder).selectExpr(join_key, "reason")
    )
    return (
        cleaning.parse_timestamps(ingested)
        .selectExpr("*", join_key)
        .join(statuses, "row", "left")
        .selectExpr(
            *ingested.columns, "published_at", "coalesce(status, 'repeat') AS status"
        )
    )
