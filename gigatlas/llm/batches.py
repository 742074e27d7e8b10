"""Executor-side helpers for small Arrow batches. A batch holds at least one row, however large."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Tool = TypeVar("Tool")

# Processing a batch of text can use up to 50 times its size in memory.
BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MiB, unless the session already sets a limit.

    Spark's default of 10,000 rows suits short rows but is far too large for whole documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` using small batches."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(map_fn, schema)


def once_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Tool], definition: bytes
) -> Callable[[], Tool]:
    """Broadcast a definition; return a getter that builds its resource once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_resource() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = factory(state["definition"])
        return state["tool"]

    return get_resource


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys in a non-empty batch."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.append(True, key_changed))


def rebatch_by_group(batches: Batches, keys: Sequence[str], about_rows: int) -> Batches:
    """Resize sorted batches to roughly ``about_rows`` rows without splitting a key group."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= about_rows:
            combined = pa.concat_batches(buffered)
            last_start = group_starts(combined, keys)[-1]
            if last_start:
                yield combined.slice(0, last_start)
            buffered = [combined.slice(last_start)]
            n_buffered = n_buffered - last_start
    if n_buffered:
        yield pa.concat_batches(buffered)


def flatten_values(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into one NumPy array plus the offsets of its values."""
    binaries = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binaries.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binaries) + 1, 8 * binaries.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and offsets. Inverse of :func:`flatten_values`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
