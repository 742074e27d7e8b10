"""Parquet layout and predicate pushdown helpers for data skipping.

Parquet stores min/max statistics for every column in each row group and page, and Spark reads only
those that can match a pushed-down filter. This only requires the rows to be suitably sorted.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_ROWS = 2_048
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.size": 32 << 20,
}
MAX_PUSHDOWN_VALUES = 500
RUN_BYTES = 96 << 20

# Spark pushes down IN lists of up to ten values as equality filters, and longer ones as one filter.
_IN_FILTER_THRESHOLD = 10
_CELL_BITS = 4
_SAMPLED_ROWS = 10_000


def lookup_write_options(column: str) -> dict[str, int | bool]:
    """Return Parquet writer options tuned for point lookups on a sorted column."""
    return {
        **SMALL_PAGE_OPTIONS,
        f"parquet.enable.dictionary#{column}": False,
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def _sort_runs(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        run = [first_batch]
        buffered_bytes = first_batch.nbytes
        while buffered_bytes < run_bytes and (batch := next(batches, None)) is not None:
            run.append(batch)
            buffered_bytes += batch.nbytes
        run = pa.concat_batches(run)
        order = pc.sort_indices(run, [(name, "ascending") for name in columns])
        for start in range(0, len(order), 4 * PAGE_ROWS):
            yield run.take(order.slice(start, 4 * PAGE_ROWS))


def sort_in_runs(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort each partition in large in-memory runs, enabling page skipping without spilling."""
    return rows.mapInArrow(
        partial(_sort_runs, columns=columns, run_bytes=RUN_BYTES), rows.schema
    )


def pushdown_in_filter(column: str, values: DataFrame) -> Column:
    """Build a pushdown IN filter on integer keys, or an always-true one if there are too many."""
    keys = (
        values.distinct().limit(MAX_PUSHDOWN_VALUES + 1).toArrow().column(0).to_pylist()
    )
    if not 0 < len(keys) <= MAX_PUSHDOWN_VALUES:
        return F.lit(bool(keys))

    def build_in_clause(literals: Sequence[int]) -> str:
        return f"{column} IN ({', '.join(map(str, literals))})"

    # The full IN list is fast to evaluate per row, while the short lists enable page skipping.
    chunk_clauses = map(build_in_clause, batched(keys, _IN_FILTER_THRESHOLD))
    return F.expr(f"{build_in_clause(keys)} AND ({' OR '.join(chunk_clauses)})")


def z_order(materialised_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a Z-order sort key that clusters rows on several columns (Morton 1966).

    Each column is split into quantile buckets, and the bits of the bucket indices are interleaved.
    Bucket boundaries come from a bounded sample; they affect only how much a scan can skip.
    """
    fraction = min(1.0, _SAMPLED_ROWS / max(materialised_df.count(), 1))
    sample = (
        materialised_df.select(*columns).dropna().sample(fraction, seed=0).toArrow()
    )
    n_buckets, key = 1 << _CELL_BITS, F.lit(0)

    def spread_bits(bucket: int) -> int:
        return sum(
            (bucket >> bit & 1) << bit * len(columns) for bit in range(_CELL_BITS)
        )

    for shift, name in enumerate(reversed(columns) if sample.num_rows else ()):
        values = sample[name].sort()
        for bucket in range(1, n_buckets):
            meets_lower_bound = (
                F.col(name) >= values[len(values) * bucket // n_buckets].as_py()
            )
            key += F.when(
                meets_lower_bound,
                spread_bits(bucket) - spread_bits(bucket - 1) << shift,
            ).otherwise(0)
    return key
