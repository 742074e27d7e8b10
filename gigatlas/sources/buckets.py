"""Bucketed Parquet storage that supports key lookups without shuffling the stored data.

Rows are bucketed and sorted by a hash of their key, and every file has a Bloom filter on that hash.
Small key sets are pushed down to the scan, which then skips nearly all files and pages. Larger sets
are broadcast, and sets too large to broadcast are shuffled to match the stored buckets.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gigatlas.operators.frames import union_by_name
from gigatlas.operators.lookups import can_broadcast
from gigatlas.operators.skipping import pushdown_in_filter, lookup_write_options
from gigatlas.session import SHUFFLE_PARTITIONS
from gigatlas.sources import folders
from gigatlas.sources.exports import SUCCESS_MARKER_SETTING, export_parquet
from gigatlas.sources.scratch import COMPRESSION

KEY_HASH_COLUMN = "_key_hash"


def probe_columns(keys: Sequence[str]) -> list[Column]:
    """Return the probe-side hash and key columns for a join against bucketed data."""
    return [F.xxhash64(*keys).alias("_hash"), F.struct(*keys).alias("_key")]


def probe_join_condition(keys: Sequence[str]) -> Column:
    """Build a join condition on :func:`probe_columns` that avoids shuffling the bucketed side."""
    # Spark would shuffle on every column compared with "=", so only the hash is an equi-join key.
    is_same_key = F.struct(*keys).between(F.col("_key"), F.col("_key"))
    return (F.col(KEY_HASH_COLUMN) == F.col("_hash")) & is_same_key


class BucketLayout:
    """The schema and bucket count shared by several folders, stored as an empty table at ``path``.

    The first write sets both, using the session's number of shuffle partitions as the bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)

    @cached_property
    def _schema(self) -> StructType:
        return self._spark.read.parquet(self._path).schema

    @property
    def _count(self) -> int:
        if not folders.is_complete(self._spark, self._path):
            return int(self._spark.conf.get(SHUFFLE_PARTITIONS))
        return self._schema[KEY_HASH_COLUMN].metadata["buckets"]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog table. The table is external, so dropping it keeps its files.
        """
        table_name = f"gigatlas_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by key hash and add the hash column, unless that column already exists."""
        if KEY_HASH_COLUMN in df.columns:
            return df
        key_hash = F.xxhash64(*self._keys)
        return df.repartition(self._count, key_hash).withColumn(
            KEY_HASH_COLUMN, key_hash
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Write a DataFrame to a folder, with one file per non-empty bucket."""
        hashed_df = self.arrange(df)
        if not folders.is_complete(self._spark, self._path):
            metadata = {"buckets": self._count}
            export_parquet(
                hashed_df.withMetadata(KEY_HASH_COLUMN, metadata).limit(0), self._path
            )
        writer = hashed_df.write.option(SUCCESS_MARKER_SETTING, True).option(
            "compression", COMPRESSION
        )
        writer = (
            writer.bucketBy(self._count, KEY_HASH_COLUMN)
            .sortBy(KEY_HASH_COLUMN)
            .options(**lookup_write_options(KEY_HASH_COLUMN))
        )
        with self._table_name() as table_name:
            location = folders.qualify_path(self._spark, folder)
            writer.saveAsTable(
                table_name, format="parquet", mode="overwrite", path=location
            )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read all rows from the given folders."""
        return self._files(paths).drop(KEY_HASH_COLUMN)

    def matching(
        self, paths: Sequence[str], lookup_df: DataFrame, how: str
    ) -> DataFrame:
        """Semi- or anti-join stored rows to the keys in ``lookup_df``, with null-safe equality."""
        keys = lookup_df.select(*self._keys)
        probes = keys.select(*probe_columns(self._keys))
        join_condition = probe_join_condition(self._keys)
        if not can_broadcast(keys):
            stored_df = union_by_name(map(self._bucketed, paths))
            probes = probes.distinct()
        elif how == "left_semi":
            stored_df = self._files(paths).filter(
                pushdown_in_filter(KEY_HASH_COLUMN, probes.select("_hash"))
            )
            probes = F.broadcast(probes)
        else:
            stored_df = self._files(paths)
            probes = F.broadcast(probes)
        return stored_df.join(probes, join_condition, how).drop(KEY_HASH_COLUMN)

    def candidates(self, paths: Sequence[str], lookup_df: DataFrame) -> DataFrame:
        """Return rows that match ``lookup_df`` on key hash. Only the lookup hashes are shuffled."""
        hashes = lookup_df.select(F.xxhash64(*self._keys).alias(KEY_HASH_COLUMN))
        if can_broadcast(hashes):
            stored_df = self._files(paths).filter(
                pushdown_in_filter(KEY_HASH_COLUMN, hashes)
            )
            hashes = F.broadcast(hashes)
        else:
            stored_df = union_by_name(map(self._bucketed, paths))
            hashes = hashes.distinct()
        return stored_df.join(hashes, KEY_HASH_COLUMN, "left_semi").drop(
            KEY_HASH_COLUMN
        )

    def _files(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _bucketed(self, folder: str) -> DataFrame:
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({KEY_HASH_COLUMN}) INTO {self._count} BUCKETS LOCATION :folder",
                {"folder": folders.qualify_path(self._spark, folder)},
            )
            return self._spark.table(table_name)
