"""Shared helpers for corpus operators: text sanitisation, deduplication by id, and sampling."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.operators.lookups import prepare_join_keys
from gigatlas.sources.scratch import materialise


def sanitised_text(column: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitised_text())


def exclude_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` on the single column of ``ids_df``, keeping all columns of ``df``."""
    (key,) = ids_df.columns
    excluded_df = prepare_join_keys(materialise(ids_df, "unwanted-ids"))
    return df.join(excluded_df, df[key] == excluded_df[key], "left_anti")


def dedupe_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate on ``key``, for operators that use it to identify rows in their output.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the first
    by ``content_col`` is kept. Only those rows are shuffled, and finding them reads only the ids.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    dup_ids_df = materialise(
        valid_df.groupBy(key).count().filter("count > 1").select(key), "repeated"
    )
    if dup_ids_df.isEmpty():
        return valid_df

    dup_rows_df = valid_df.join(
        prepare_join_keys(dup_ids_df), valid_df[key] == dup_ids_df[key], "left_semi"
    ).select(F.struct("*").alias("row"))
    window = Window.partitionBy(f"row.{key}").orderBy(
        f"row.{content_col}", F.to_json("row")
    )
    deduped_df = (
        dup_rows_df.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .select("row.*")
    )
    return exclude_ids(valid_df, dup_ids_df).union(deduped_df)


def bounded_sample(
    df: DataFrame, n_rows: int, size: int, hash_col: Column
) -> DataFrame:
    """Sample the ``size`` rows, out of ``n_rows``, with the lowest 64-bit ``hash_col``.

    A plain top-n would take ``size`` rows from every task. Pre-filtering on the hash limits the
    total across all tasks to about ``size`` plus a margin of ten standard deviations.
    """
    oversample_size = size + 10 * math.sqrt(size) + 60
    return (
        df.filter((hash_col / 2.0**64 + 0.5) * n_rows <= oversample_size)
        .orderBy(hash_col)
        .limit(size)
    )
