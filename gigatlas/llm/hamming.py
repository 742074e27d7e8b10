"""Find similar 64-bit fingerprints with multi-index hashing (Norouzi, Punjani and Fleet 2012).

When split into ``m`` segments, two fingerprints at Hamming distance ``r`` differ in at most
``r // m`` bits of at least one segment. Each segment therefore gets its own hash table. A
fingerprint is indexed by its segment value and probes the buckets in a small Hamming ball around
that value. The resulting candidates are verified on all 64 bits.

Near-duplicates cause bucket skew. Oversized buckets are split recursively by applying the same
pigeonhole argument to the unused bits, which bounds the group size per task without losing edges.
Tasks emit only enough edges to preserve connectivity, never all pairs.
"""

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.llm.batches import Batches, group_starts, map_batches, rebatch_by_group
from gigatlas.llm.components import EDGE_SCHEMA, UnionFind
from gigatlas.operators.frames import union_by_name
from gigatlas.operators.lookups import join_lookup
from gigatlas.sources.scratch import materialise

MAX_BUCKET = 1_024
# A bucket holds the fingerprints for which ``fingerprint & mask == key``.
_BUCKET_KEYS = ["key", "mask"]
_BATCH_ROWS = 100_000
# The value of each bit in a signed 64-bit integer.
_BIT_MASKS = [*(1 << shift for shift in range(63)), -(1 << 63)]


def _long_array(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _segment_bits(n_segments: int) -> list[list[int]]:
    return [segment.tolist() for segment in np.array_split(_BIT_MASKS, n_segments)]


def _expand_probes(indexed: DataFrame, radius: int, n_segments: int) -> DataFrame:
    """Explode each indexed row into one row for its own bucket and one per probed bucket.

    Only the higher of two neighbouring buckets probes the lower, so each pair is found once.
    """
    hamming_balls = []
    for bits in _segment_bits(n_segments):
        flips = [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        hamming_balls.append(F.when(F.col("mask") == sum(bits), _long_array(flips)))
    return (
        indexed.withColumn("flips", F.explode(F.coalesce(*hamming_balls)))
        .filter("(key ^ flips) <= key")
        .withColumn("key", F.expr("key ^ flips"))
        .drop("flips")
    )


def _split_buckets(probes: DataFrame, max_distance: int) -> DataFrame:
    """Assign rows to sub-buckets: similar fingerprints match on some part of the unused bits."""
    n_parts = max_distance + 1
    unused_bits = F.filter(
        _long_array(_BIT_MASKS), lambda bit: bit.bitwiseAND(F.col("mask")) == 0
    )
    part_sql = f"aggregate(filter(unused, (bit, n) -> n % {n_parts} = which), 0L, (a, b) -> a | b)"
    parts = F.expr(f"transform(sequence(0, {max_distance}), which -> {part_sql})")
    submasks = probes.select("mask").distinct().withColumn("unused", unused_bits)
    submasks = submasks.select("mask", F.explode(parts).alias("part"))
    return join_lookup(probes, submasks, ["mask"], spread_by="node").selectExpr(
        "node",
        "fingerprint",
        "mask | part AS mask",
        "key | (fingerprint & part) AS key",
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare each row with its bucket's indexed fingerprints, which must sort first in it."""
    for batch in rebatch_by_group(batches, _BUCKET_KEYS, _BATCH_ROWS):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        starts = group_starts(batch, _BUCKET_KEYS)
        sizes = np.diff(starts, append=batch.num_rows)
        n_indexed = np.add.reduceat(
            batch["is_filed"].to_numpy(zero_copy_only=False), starts
        )
        rows = np.arange(batch.num_rows)
        candidates = np.repeat(starts, sizes)
        stops = np.minimum(np.repeat(starts + n_indexed, sizes), rows)

        union_find = UnionFind(batch["node"].to_numpy())
        while (has_candidate := candidates < stops[rows]).any():
            rows = rows[has_candidate]
            candidates = candidates[has_candidate]
            is_match = (
                np.bitwise_count(fingerprints[rows] ^ fingerprints[candidates])
                <= max_distance
            )
            union_find.connect(rows[is_match], candidates[is_match])
            candidates += 1
        yield union_find.links()


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialised table of distinct ``fingerprint`` values, each with a unique
    ``node``. For n fingerprints, segments should be about log2(n) bits long.
    """
    # Splitting stops making progress when only max_distance bits are unused.
    is_oversized = F.col("count") > max(max_bucket_size, 1 << max_distance)
    radius = max_distance // n_segments
    masks = _long_array([sum(bits) for bits in _segment_bits(n_segments)])
    segments = fingerprints.select(
        "node", "fingerprint", F.explode(masks).alias("mask")
    )
    indexed = segments.withColumn("key", F.expr("fingerprint & mask"))

    # A bucket is skewed if it is oversized or is probed by an oversized bucket.
    probes = _expand_probes(indexed, radius, n_segments)
    final_probes = []
    skewed = _expand_probes(
        indexed.groupBy(*_BUCKET_KEYS).count().filter(is_oversized), radius, n_segments
    )
    while True:
        skewed = materialise(skewed.select(*_BUCKET_KEYS).distinct(), "crowded-buckets")
        if skewed.isEmpty():
            break
        skew_flags = skewed.withColumn("is_crowded", F.lit(True))
        flagged = join_lookup(
            probes, skew_flags, _BUCKET_KEYS, "left", spread_by="node"
        )
        final_probes.append(flagged.filter("is_crowded IS NULL").drop("is_crowded"))
        probes = materialise(
            _split_buckets(flagged.filter("is_crowded"), max_distance), "probes"
        )
        index_key = F.expr("fingerprint & mask")
        skewed = probes.groupBy(*_BUCKET_KEYS, index_key).count().filter(is_oversized)

    by_bucket = (
        union_by_name([*final_probes, probes])
        .repartition(*_BUCKET_KEYS)
        .withColumn("is_filed", F.expr("key = (fingerprint & mask)"))
        .sortWithinPartitions(*_BUCKET_KEYS, F.desc("is_filed"))
    )
    return map_batches(
        by_bucket, partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )
