"""Look up rows in a key set too large to broadcast, one bounded partition at a time.

Keys are shuffled in a packed binary column ``keys``, at eight bytes each. A join would need one
row per key, which is several times larger.
"""

from collections.abc import Callable
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gigatlas.llm.batches import Batches, flatten_values, group_starts, map_batches
from gigatlas.operators.frames import union_by_name, with_sql_columns


def key_index(packed: bytes) -> pd.Index:
    """Build a deduplicated hash index from packed keys."""
    return pd.Index(np.frombuffer(packed, np.int64)).unique()


def map_groups_with_keys(
    df: DataFrame,
    packed: DataFrame,
    group_col: str,
    func: Callable[[Batches, pd.Index], Batches],
    schema: str,
) -> DataFrame:
    """Cogroup rows and keys by the integer column ``group_col`` and apply ``func`` to each group.

    Keys sort before rows, so a task keeps only the keys in memory and streams the rows.
    Groups with no keys are skipped.
    """

    def split_into_runs(batches: Batches) -> Batches:
        for batch in batches:
            bounds = [*group_starts(batch, [group_col, "is_row"]), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(bounds)
            )

    def process_partition(batches: Batches) -> Batches:
        for _, group_runs in groupby(
            split_into_runs(batches), lambda run: run[group_col][0].as_py()
        ):
            keys = b""
            for is_row, runs in groupby(
                group_runs, lambda run: run["is_row"][0].as_py()
            ):
                if not is_row:
                    keys = b"".join(flatten_values(run["keys"])[0] for run in runs)
                elif keys:
                    yield from func(runs, key_index(keys))

    combined = union_by_name(
        [
            with_sql_columns(packed.select(group_col, "keys"), is_row="0"),
            with_sql_columns(df, is_row="1"),
        ]
    )
    return map_batches(
        combined.repartition(group_col).sortWithinPartitions(group_col, "is_row"),
        process_partition,
        schema,
    )
