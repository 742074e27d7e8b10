"""Exact ranks and quantiles with a bounded number of rows per task.

Spark's ``percentile`` keeps all distinct values of a group in one buffer, and a window sorts the
whole group in one task. This module first reduces groups to histograms. If those are still large,
they are range-partitioned, and only the partition totals are combined in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.operators.frames import with_sql_columns
from gigatlas.sources.scratch import materialise

MAX_WINDOW_ROWS = 1_000_000
MAX_BITMAP_BYTES = 64 << 20
_BLOCK_BITS = 14
_BLOCK_BYTES = (1 << _BLOCK_BITS) // 8


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Count each non-null value per group as ``n``, summing ``weight`` for pre-aggregated rows."""
    count = f"sum({weight})" if weight else "count(*)"
    return (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(F.expr(f"{count} AS n"))
    )


def _windowed_totals(
    rows: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    running_window = f"{partition_by} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    full_window = f"{partition_by} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return rows.selectExpr(
        "*",
        *(f"sum({n}) OVER ({running_window}) - {n} AS {n}_below" for n in counts),
        *(f"sum({n}) OVER ({full_window}) AS {n}_total" for n in counts),
    )


def running_totals(
    materialised: DataFrame,
    keys: Sequence[str],
    order: str,
    counts: Sequence[str] = ("n",),
    range_rows: int | None = None,
) -> DataFrame:
    """Add ``<count>_below`` and ``<count>_total`` for each column in ``counts``.

    These are the exclusive running sum by ``order`` (ties in arbitrary order) and the total, both
    per group. Each task processes at most about ``range_rows`` rows; set it below the default for
    wide rows.
    """
    n_ranges = math.ceil(materialised.count() / (range_rows or MAX_WINDOW_ROWS))
    if n_ranges <= 1:
        return _windowed_totals(materialised, keys, order, counts)

    # Range boundaries are sampled, so materialise the partitions before both sides of the join
    # read them. The join key is a struct, which makes the comparison null-safe.
    range_key = F.struct(*keys, F.spark_partition_id().alias("_range"))
    partitioned = materialised.repartitionByRange(n_ranges, *keys, order).withColumn(
        "_cell", range_key
    )
    partitioned = materialise(partitioned, "ranges")
    range_sums = partitioned.groupBy("_cell").agg(
        *(F.sum(n).alias(f"_{n}") for n in counts)
    )
    group_keys = [f"_cell.{key}" for key in keys]
    offsets = _windowed_totals(
        range_sums, group_keys, "_cell._range", [f"_{n}" for n in counts]
    )
    return with_sql_columns(
        _windowed_totals(partitioned, ["_cell"], order, counts).join(offsets, "_cell"),
        **{f"{n}_below": f"{n}_below + _{n}_below" for n in counts},
        **{f"{n}_total": f"_{n}_total" for n in counts},
    ).drop(*offsets.columns)


def distribution(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's :func:`histogram` with its :func:`running_totals`."""
    counts = materialise(histogram(rows, keys, value, weight), "histogram")
    return running_totals(counts, keys, value)


def quantile(value: str, q: float) -> Column:
    """Return a quantile aggregate over :func:`running_totals`, interpolated at ``q * (n - 1)``."""
    position = f"((n_total - 1) * {q}D)"
    lower = f"min(if(n_below + n > floor({position}), {value}, NULL))"
    upper = f"min(if(n_below + n > ceil({position}), {value}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def weighted_mean(value: str) -> Column:
    """Return an aggregate expression for the frequency-weighted mean of a histogram."""
    return F.expr(f"try_divide(sum({value} * n), sum(n))")


def weighted_std(value: str) -> Column:
    """Return an aggregate expression for the sample standard deviation of a histogram.

    The result is exactly 0 for a single repeated value.
    """
    sum_squares = (
        f"greatest(sum({value} * {value} * n) - pow(sum({value} * n), 2) / sum(n), 0)"
    )
    return F.expr(
        f"sqrt(try_divide(if(min({value}) < max({value}), {sum_squares}, 0), sum(n) - 1))"
    )


def medians(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's value count (``n``) and exact ``median``."""
    totals = distribution(rows, keys, value, weight)
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), quantile(value, 0.5).alias("median")
    )


def _number_rows_with_bitmaps(
    blocked: DataFrame, order: str, name: str
) -> DataFrame | None:
    """Number rows without shuffling them, by counting preceding set bits in per-block bitmaps.

    Returns None if the bitmaps are too large to broadcast, or if ``order`` has nulls or duplicates.
    """
    if blocked.select("_block").distinct().count() * _BLOCK_BYTES > MAX_BITMAP_BYTES:
        return None
    bit_pos = f"pmod({order}, {1 << _BLOCK_BITS})"
    bitmap = F.expr(
        f"substr(bitmap_construct_agg({bit_pos}), 1, {_BLOCK_BYTES}) AS _bitmap"
    )
    blocks = materialise(
        blocked.groupBy("_block").agg(F.count("*").alias("n"), bitmap), "bitmaps"
    )
    if not blocks.filter("n <> bitmap_count(_bitmap)").isEmpty():
        return None
    totals = running_totals(blocks, [], "_block")
    offsets = F.broadcast(totals.selectExpr("_block", "_bitmap", "n_below AS _start"))
    prefix_count = f"bitmap_count(substr(_bitmap, 1, int({bit_pos} div 8)))"
    current_byte = (
        f"int(conv(hex(substr(_bitmap, int({bit_pos} div 8) + 1, 1)), 16, 10))"
    )
    rank_in_byte = f"bit_count({current_byte} & (shiftleft(2, int({bit_pos} % 8)) - 1))"
    return (
        blocked.join(offsets, "_block")
        .withColumn(name, F.expr(f"_start + {prefix_count} + {rank_in_byte}"))
        .drop(*offsets.columns)
    )


def number_rows(
    materialised: DataFrame, order: str, name: str, within: str | None = None
) -> DataFrame:
    """Number rows consecutively from 1 by a unique integer column, shuffling them at most once.

    Rows are ranked in blocks that share the column's high bits, which bounds the block size for
    any value distribution. Rows are shuffled only if there are very many blocks. If ``order`` is
    unique only per value of the ``within`` column, rows sort by that column first (nulls first).
    """
    block = F.shiftright(order, _BLOCK_BITS)
    blocked = materialised.withColumn(
        "_block", F.struct(within, block) if within else block
    )
    if (numbered := _number_rows_with_bitmaps(blocked, order, name)) is not None:
        return numbered
    offsets = distribution(blocked, [], "_block").selectExpr(
        "_block", "n_below AS _start"
    )
    rank_in_block = F.row_number().over(Window.partitionBy("_block").orderBy(order))
    return (
        blocked.withColumn(name, rank_in_block)
        .join(offsets, "_block")
        .withColumn(name, F.col("_start") + F.col(name))
        .drop("_block", "_start")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {n}")
