"""File stream sources for raw postings, and helpers shared by all streaming jobs.

Jobs that must detect arbitrarily late duplicates can't bound a state store with a watermark. They
use no state store and instead look up each batch in the tables they already maintain. The jobs in
:mod:`~gigatlas.streaming.recent` accept a lateness limit and use Spark-managed state.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gigatlas import schemas
from gigatlas.operators import cleaning
from gigatlas.sources import folders, scratch
from gigatlas.sources.exports import SUCCESS_MARKER_SETTING
from gigatlas.sources.versioned import VersionedTable

RAW_SCHEMA = schemas.INPUT_TABLES["postings"]
DELIVERY_SCHEMA = schemas.INPUT_TABLES["rescrapes"]
_ROWS_PER_FILE = 2_000_000


def read_arrivals(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream raw postings from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schemas.to_ddl(RAW_SCHEMA)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream deliveries from ``folder``, each a subdirectory of raw rows with one ``batch_no``.

    A delivery should appear atomically, for example through a rename. Files added after a running
    job has picked it up are treated as a separate delivery.
    """
    return spark.readStream.schema(schemas.to_ddl(DELIVERY_SCHEMA)).parquet(
        f"{folder}/*"
    )


def read_stored_rows(spark: SparkSession, path: str, *added_columns: str) -> DataFrame:
    """Read the delivered rows under ``path``, if any, including the columns added by a job."""
    schema_ddl = ", ".join([schemas.to_ddl(DELIVERY_SCHEMA), *added_columns])
    if not folders.exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path, recursiveFileLookup=True)


def replay_as_stream(raw: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of at least ``batches`` batches, to backfill a job.

    Row order is not guaranteed. Each row is staged once, so a restart sees the same files, followed
    by new ones for any ``seq`` added to the table since.
    """
    spark = raw.sparkSession
    load_dirs = (f"{folder}/{name}" for name in folders.children(spark, folder))
    staged_dirs = [
        load_dir for load_dir in load_dirs if folders.is_complete(spark, load_dir)
    ]
    new_rows = (
        raw.join(spark.read.parquet(*staged_dirs), "seq", "left_anti")
        if staged_dirs
        else raw
    )
    files_per_batch = spark.sparkContext.defaultParallelism
    if not (staged_dirs and new_rows.isEmpty()):
        output_df = new_rows.select(*RAW_SCHEMA)
        n_files = batches * files_per_batch
        n_rows = new_rows.count()
        if n_rows <= cleaning.MAX_SHUFFLED_ROWS:
            output_df = output_df.repartition(n_files, "seq")
            rows_per_file = _ROWS_PER_FILE
        else:
            rows_per_file = min(math.ceil(n_rows / n_files), _ROWS_PER_FILE)
        writer = output_df.write.option("maxRecordsPerFile", rows_per_file).option(
            SUCCESS_MARKER_SETTING, True
        )
        path = f"{folder}/load-{len(staged_dirs)}"
        writer.parquet(path, mode="overwrite", compression=scratch.COMPRESSION)
    return read_arrivals(spark, f"{folder}/load-*", files_per_batch)


def stream_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
) -> VersionedTable:
    """Open a versioned table for a streaming job, with a bounded number of commit directories."""
    return VersionedTable(spark, path, keys, keep_labels=False, bucket_by=bucket_by)


def _build_stream_writer(
    rows: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_to(
    rows: DataFrame, path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, using the same triggers as :func:`start`."""
    writer = _build_stream_writer(rows, folder, every).option(
        "compression", scratch.COMPRESSION
    )
    return writer.start(path, format="parquet")


def parse_batch_number(label: str) -> int:
    """Extract the batch number from a label generated by :func:`start`."""
    return int(label.removeprefix("batch-"))


def start(
    raw: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with a label that is stable across retries.

    A batch's scratch tables are deleted when it finishes. ``every`` is the trigger interval (such
    as ``"1 minute"``); if omitted, the query processes all available data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    return _build_stream_writer(raw, folder, every).foreachBatch(run_batch).start()
