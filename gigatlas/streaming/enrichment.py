"""Enrich incoming postings with reference statistics: their country group and its median pay.

The statistics are static, so the job is a stateless stream-static join and each incoming row is
processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigatlas.operators import cleaning
from gigatlas.operators.lookups import can_broadcast, join_materialised
from gigatlas.operators.pay import analysable_pay
from gigatlas.operators.ranks import medians
from gigatlas.settings import RARE_COUNTRY, Settings
from gigatlas.sources import folders
from gigatlas.sources.exports import export_parquet
from gigatlas.sources.scratch import materialise, scope
from gigatlas.streaming import arrivals

_GROUP_KEYS = ["country_grouped", "pay_type"]
_NUM_SALTS = 32


def _country_group(settings: Settings) -> Column:
    meets_min_rows = F.col("country_postings") >= settings.min_country_rows
    return F.when(meets_min_rows, F.col("country")).otherwise(RARE_COUNTRY)


def has_reference_stats(spark: SparkSession, job_dir: str) -> bool:
    return folders.is_complete(spark, f"{job_dir}/group_medians")


def store_reference_stats(
    postings: DataFrame, job_dir: str, settings: Settings
) -> None:
    """Write clean posting counts per country, and median pay per country group and pay type."""
    with scope(postings.sparkSession):
        pay_counts = postings.groupBy("country", "pay_type", analysable_pay()).count()
        pay_counts = materialise(pay_counts, "amounts")
        totals = pay_counts.groupBy("country").agg(
            F.sum("count").alias("country_postings")
        )
        country_counts = export_parquet(totals, f"{job_dir}/country_counts")
        grouped = join_materialised(
            pay_counts, country_counts, ["country"], spread_by="pay"
        ).withColumn("country_grouped", _country_group(settings))
        group_medians = medians(grouped, _GROUP_KEYS, "pay", weight="count")
        export_parquet(
            group_medians.selectExpr(*_GROUP_KEYS, "median AS group_median"),
            f"{job_dir}/group_medians",
        )


def _join_reference_stats(
    stream: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Left join the stream to the reference statistics at ``path``.

    A stream's hot keys aren't known in advance, so all keys are salted if the statistics are too
    large to broadcast.
    """
    stats = stream.sparkSession.read.parquet(path)
    if can_broadcast(stats):
        return stream.join(F.broadcast(stats), list(keys), "left")
    salted_stats = stats.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    salted_stream = stream.withColumn("_salt", F.pmod(F.hash("seq"), F.lit(_NUM_SALTS)))
    return salted_stream.join(salted_stats, [*keys, "_salt"], "left").drop("_salt")


def enrich_postings(
    raw: DataFrame, job_dir: str, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Enrich valid incoming rows and append them to the table for :func:`read_enriched_postings`.

    Duplicate and late rows are included. The statistics must first be written by
    :func:`store_reference_stats`. A country missing from them has a posting count of zero, and so
    is grouped with the rare countries.
    """
    if not has_reference_stats(raw.sparkSession, job_dir):
        raise FileNotFoundError(f"no stored country figures at {job_dir}")
    enriched = (
        cleaning.derive_columns(cleaning.filter_valid_postings(raw), settings)
        .transform(_join_reference_stats, f"{job_dir}/country_counts", ["country"])
        .withColumn("country_postings", F.zeroifnull("country_postings"))
        .withColumn("country_grouped", _country_group(settings))
        .transform(_join_reference_stats, f"{job_dir}/group_medians", _GROUP_KEYS)
        .select(
            *(
                "seq",
                "link",
                "country",
                "country_postings",
                *_GROUP_KEYS,
                "pay_value",
                "group_median",
            ),
            (analysable_pay() / F.col("group_median")).alias("pay_ratio"),
        )
    )
    return arrivals.append_to(enriched, f"{job_dir}/enriched", job_dir, every)


def read_enriched_postings(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the rows of all completed batches. ``pay_ratio`` is null where pay can't be analysed."""
    return spark.read.parquet(f"{job_dir}/enriched")
