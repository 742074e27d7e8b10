"""Hourly data quality metrics for the raw feed: row counts, duplicates and missing fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigatlas import schemas
from gigatlas.functions import dates
from gigatlas.functions.numbers import nan_to_null
from gigatlas.operators.cleaning import parse_timestamps
from gigatlas.operators.frames import union_by_name
from gigatlas.sources.versioned import VersionedTable
from gigatlas.streaming import arrivals

UNDATED = "undated"
_COUNT_COLUMNS = ("n_rows", "n_links", "n_untitled", "n_no_country", "n_no_pay")


def _monitor_table(spark: SparkSession, folder: str) -> VersionedTable:
    return arrivals.stream_table(spark, f"{folder}/hours")


def _find_new_links(df: DataFrame, seen_links: VersionedTable) -> DataFrame:
    """Return the distinct (period, link) pairs not seen in any earlier batch."""
    pairs = df.select("period", "link").dropna()
    if not seen_links.exists():
        return pairs.distinct()
    return pairs.distinct().join(seen_links.lookup(pairs), pairs.columns, "left_anti")


def _count_by_period(df: DataFrame) -> DataFrame:
    return df.groupBy("period").agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(title IS NULL) AS n_untitled"),
        F.expr("count_if(coalesce(country, '') = '') AS n_no_country"),
        F.count_if(F.coalesce(*map(nan_to_null, schemas.PAY_FIELDS)).isNull()).alias(
            "n_no_pay"
        ),
    )


def watch_collection(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate all incoming rows, including duplicates, for :func:`read_collection_monitor`."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        spark = batch_df.sparkSession
        metrics = _monitor_table(spark, folder)
        seen_links = arrivals.stream_table(
            spark, f"{folder}/links", bucket_by=["period", "link"]
        )
        period = F.coalesce(dates.hour_label("published_at"), F.lit(UNDATED))
        df = parse_timestamps(batch_df).withColumn("period", period)

        seen_links.upsert(_find_new_links(df, seen_links), batch_label)
        new_links = seen_links.committed(batch_label).selectExpr(
            "period", "1L AS n_links"
        )
        counts = [
            _count_by_period(df),
            new_links,
            *([metrics.read()] if metrics.exists() else []),
        ]
        totals = (
            F.zeroifnull(F.sum(column)).alias(column) for column in _COUNT_COLUMNS
        )
        metrics.replace(
            union_by_name(counts).groupBy("period").agg(*totals), batch_label
        )

    return arrivals.start(raw, folder, process_batch, every)


def read_collection_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics as of the last completed batch: a row per UTC hour, one for undated rows."""
    return _monitor_table(spark, folder).read()
