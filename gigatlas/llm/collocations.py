"""Collocation mining based on exact counts of frequent n-grams.

Most n-grams occur once or twice, and shuffling them all as strings would move many times the size
of the corpus. The first pass therefore shuffles only short hashes. Each hash partition merges the
counts from all text blocks into one :mod:`~gigatlas.llm.misra_gries` summary, whose capacity
exceeds the partition's total count divided by the threshold. This retains every frequent n-gram,
and hash collisions can only increase a counter. The second pass counts the candidates exactly, by
their text.

A small candidate set is broadcast. Otherwise, each bucket of texts looks up its hashes in the hash
partitions, so only candidates are ever converted to strings. Each block emits an n-gram only once,
so even the most frequent phrase causes no skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.llm import misra_gries, ngrams
from gigatlas.llm.batches import (
    Batches,
    to_binary_array,
    flatten_values,
    group_starts,
    map_batches,
    once_per_worker,
)
from gigatlas.llm.corpus import sanitised_text
from gigatlas.llm.key_routing import map_groups_with_keys, key_index
from gigatlas.operators import lookups
from gigatlas.operators.ranks import top_per_group
from gigatlas.sources.scratch import materialise

UNDETERMINED_LANG = "und"
_LISTS_MERGED_AT_ONCE = 32
_PHRASE_COUNT_SCHEMA = "group binary, phrase binary, count long"


@dataclass(frozen=True)
class MiningConfig:
    """Phrase mining settings. The two byte sizes affect performance only, not results.

    Attributes:
        min_count: Minimum number of occurrences of a phrase within its language.
        max_words: Maximum number of words in a phrase.
        block_bytes: Bytes of text a task processes at once. Memory use is about 30 times this.
        partition_bytes: Bytes of corpus text per hash partition, which bounds its summary size.
    """

    min_count: int = 30
    max_words: int = 4
    block_bytes: int = 4 << 20
    partition_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words, self.block_bytes, self.partition_bytes)
            < 1
        ):
            raise ValueError("counts and sizes must be at least 1")


def _keys(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map hashes to keys: the partition in the upper 32 bits, a fingerprint in the lower 32."""
    return (hashes % np.uint64(n_partitions << 32)).view(np.int64)


def _counter_type(mining: MiningConfig) -> np.dtype:
    return np.min_scalar_type(-mining.min_count - 1)


def _summarise_blocks(
    batches: Batches, mining: MiningConfig, n_partitions: int
) -> Batches:
    """Yield the total n-gram count, fingerprints and counters for each block and partition."""
    for block in ngrams.iter_blocks(batches, mining.max_words, mining.block_bytes):
        key_arrays = [
            _keys(hashes, n_partitions) for *_, hashes in block.hashed(mining.max_words)
        ]
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        offsets = np.append(starts, len(keys))
        # A counter at the threshold is retained by every merge, so it is safe to cap it there.
        counters = np.minimum(counts, mining.min_count).astype(_counter_type(mining))
        summaries = {
            "partition": keys[starts] >> 32,
            "mass": np.add.reduceat(counts, starts),
            "names": to_binary_array(keys.astype(np.uint32), offsets),
            "counters": to_binary_array(counters, offsets),
        }
        yield pa.record_batch(summaries)


def _find_candidate_keys(
    texts: DataFrame, mining: MiningConfig, n_partitions: int
) -> DataFrame:
    """Return the packed ``keys`` that may be frequent, using each partition's merged summary."""

    def iter_summaries(
        batches: Batches,
    ) -> Iterator[tuple[int, int, misra_gries.Summary]]:
        for batch in batches:
            fingerprints, offsets = flatten_values(batch["names"], np.uint32)
            counters, _ = flatten_values(batch["counters"], _counter_type(mining))
            starts = group_starts(batch, ["partition"])
            for row, end in zip(
                starts, np.append(offsets[starts[1:]], len(fingerprints))
            ):
                span = slice(offsets[row], end)
                partition, total = (
                    batch[name][row].as_py() for name in ("partition", "mass")
                )
                yield partition, total, misra_gries.Summary(
                    fingerprints[span], counters[span]
                )

    def merge_summaries(batches: Batches) -> Batches:
        for (partition, total), summaries in groupby(
            iter_summaries(batches), itemgetter(0, 1)
        ):
            capacity = misra_gries.capacity_for(total, mining.min_count)
            merged = misra_gries.merge_stream(map(itemgetter(2), summaries), capacity)
            keys = (partition << 32) + merged.may_reach(mining.min_count).astype(
                np.int64
            )
            yield pa.record_batch({"partition": [partition], "keys": [keys.tobytes()]})

    summarise = partial(_summarise_blocks, mining=mining, n_partitions=n_partitions)
    schema = "partition long, mass long, names binary, counters binary"
    partition_total = F.sum("mass").over(Window.partitionBy("partition"))
    summaries_df = map_batches(texts, summarise, schema).withColumn(
        "mass", partition_total
    )
    sorted_df = summaries_df.sortWithinPartitions("partition")
    return map_batches(sorted_df, merge_summaries, "partition long, keys binary")


def _count(
    batches: Batches, wanted: pd.Index, mining: MiningConfig, n_partitions: int
) -> Batches:
    """Yield the per-block ``count`` of each ``phrase`` whose key is in ``wanted``."""
    for block in ngrams.iter_blocks(batches, mining.max_words, mining.block_bytes):
        for n_words, positions, hashes in block.hashed(mining.max_words):
            keys = _keys(hashes, n_partitions)
            mask = wanted.get_indexer(keys) >= 0
            yield from block.spelled(n_words, positions[mask], keys[mask]).drop_columns(
                "key"
            ).to_batches()


def _assign_buckets(texts: DataFrame, bucket_bytes: int) -> DataFrame:
    """Group adjacent texts into buckets (``lot``), materialised so retries cannot reassign them."""

    def assign_ids(batches: Batches) -> Batches:
        for bucket in ngrams.coalesce_batches(batches, bucket_bytes):
            yield bucket.set_column(
                0, "lot", pa.repeat(bucket["lot"][0], bucket.num_rows)
            )

    indexed_df = texts.select(
        F.monotonically_increasing_id().alias("lot"), "group", "text"
    )
    return materialise(
        map_batches(indexed_df, assign_ids, "lot long, group binary, text string"),
        "lots",
    )


def _candidate_keys_by_bucket(
    buckets_df: DataFrame,
    candidates_df: DataFrame,
    mining: MiningConfig,
    n_partitions: int,
) -> DataFrame:
    """Return the packed candidate ``keys`` that occur in each bucket (``lot``), per partition."""

    def build_requests(batches: Batches) -> Batches:
        for batch in ngrams.coalesce_batches(batches, 8 * mining.block_bytes):
            for start, end in pairwise([*group_starts(batch, ["lot"]), batch.num_rows]):
                for summary in _summarise_blocks(
                    [batch.slice(start, end - start)], mining, n_partitions
                ):
                    bucket_ids = pa.repeat(batch["lot"][start], summary.num_rows)
                    yield summary.select(["partition", "names"]).append_column(
                        "lot", bucket_ids
                    )

    def match_keys(batches: Batches, candidate_keys: pd.Index) -> Batches:
        for batch in batches:
            fingerprints, offsets = flatten_values(batch["names"], np.uint32)
            keys = (batch["partition"][0].as_py() << 32) + fingerprints.astype(np.int64)
            matches = np.flatnonzero(candidate_keys.get_indexer(keys) >= 0)
            ends = matches.searchsorted(offsets)
            result = pa.record_batch(
                {"lot": batch["lot"], "keys": to_binary_array(keys[matches], ends)}
            )
            yield result.filter(np.diff(ends) > 0)

    requests_df = map_batches(
        buckets_df, build_requests, "partition long, names binary, lot long"
    )
    return map_groups_with_keys(
        requests_df, candidates_df, "partition", match_keys, "lot long, keys binary"
    )


def _occurrences(
    texts: DataFrame, mining: MiningConfig, n_partitions: int
) -> DataFrame:
    """Return the exact per-block ``count`` of each candidate ``phrase`` from the first pass."""
    candidates_df = materialise(
        _find_candidate_keys(texts, mining, n_partitions), "surviving-phrases"
    )
    count_phrases = partial(_count, mining=mining, n_partitions=n_partitions)
    if lookups.can_broadcast(candidates_df):
        keys = b"".join(candidates_df.toArrow()["keys"].to_pylist())
        get_index = once_per_worker(texts.sparkSession, key_index, keys)
        return map_batches(
            texts,
            lambda batches: count_phrases(batches, get_index()),
            _PHRASE_COUNT_SCHEMA,
        )
    buckets_df = _assign_buckets(texts, mining.block_bytes)
    bucket_keys_df = _candidate_keys_by_bucket(
        buckets_df, candidates_df, mining, n_partitions
    )
    return map_groups_with_keys(
        buckets_df, bucket_keys_df, "lot", count_phrases, _PHRASE_COUNT_SCHEMA
    )


def frequent_phrases(
    docs: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the exact ``count`` of each frequent ``phrase`` per ``lang``, including single words.

    A-Z is lower-cased, words are split on spaces and tabs, and no phrase spans a line break or any
    of ``.,;:!?``. Overlapping occurrences are all counted. The empty phrase holds the language's
    total word count.

    Null text is treated as empty and a null language as ``"und"``. Long texts are processed in
    blocks, which does not affect the result. Duplicate rows are counted, ids and other columns are
    not read, and empty input returns no rows. Scans the texts three times, the first time only to
    measure their length.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG)).cast(
        "binary"
    )
    texts = docs.select(
        lang.alias("group"), F.concat(sanitised_text(), F.lit("\n")).alias("text")
    )
    (n_bytes,) = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()
    n_partitions = (n_bytes or 0) // mining.partition_bytes + 1
    return (
        _occurrences(texts, mining, n_partitions)
        .groupBy("group", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= mining.min_count)
        .selectExpr("string(group) AS lang", "string(phrase) AS phrase", "count")
    )


def _subphrase_sql(start: str, n_words: str) -> str:
    return f"array_join(slice(words, {start}, {n_words}), ' ')"


def _decimal_cast_sql(count: str) -> str:
    return f"CAST({count} AS decimal(20, 0))"


def _find_weakest_splits(candidates_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's lowest split ``score`` and that split's counts ``l`` and ``r``.

    Every subphrase of a frequent phrase is also frequent, so it is present in ``counts``.
    """
    sides_sql = (
        f"array({_subphrase_sql('1', 'k')}, {_subphrase_sql('k + 1', 'size(words)')})"
    )
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    )
    parts_df = splits_df.selectExpr(
        "lang", "phrase", "a", "k", f"posexplode({sides_sql}) AS (side, part)"
    )
    part_counts_df = counts.withColumnRenamed("phrase", "part")
    score_sql = f"2000000 * {_decimal_cast_sql('a')} div ({_decimal_cast_sql('l')} + r)"
    return (
        lookups.salted_join(
            parts_df, part_counts_df, ["lang", "part"], spread_by="phrase"
        )
        .repartition("lang", "phrase")
        .groupBy("phrase", "lang", "a", "k")
        .agg(
            F.expr("max(if(side = 0, count, 0)) AS l"),
            F.expr("max(if(side = 1, count, 0)) AS r"),
        )
        .groupBy("phrase", "lang", "a")
        .agg(F.expr(f"min(struct({score_sql} AS score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _max_superphrase_counts(candidates_df: DataFrame) -> DataFrame:
    """Return each subphrase with the highest count among the longer candidates that contain it."""
    return (
        candidates_df.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS width")
        .selectExpr("*", "explode(sequence(1, size(words) - width + 1)) AS first")
        .groupBy("lang", F.expr(f"{_subphrase_sql('first', 'width')} AS phrase"))
        .agg(F.max("a").alias("hosted"))
    )


def score_phrases(counts: DataFrame, subsumption_pct: int = 80) -> DataFrame:
    """Score the multi-word phrases in the materialised output of :func:`frequent_phrases`.

    ``a`` is the phrase count and ``n`` is the language's total word count. For a split of the
    phrase, ``l`` and ``r`` are the counts of the left and right parts. ``score`` is the lowest Dice
    coefficient over all splits, in integer millionths, with ties going to the first split. A phrase
    is dropped if a single longer phrase accounts for at least ``subsumption_pct`` percent of its
    occurrences. All arithmetic is exact.
    """
    candidates_df = counts.where(F.col("phrase").contains(" ")).selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    filtered_df = (
        _find_weakest_splits(candidates_df, counts)
        .join(_max_superphrase_counts(candidates_df), ["lang", "phrase"], "left")
        .where(
            f"hosted IS NULL OR 100 * {_decimal_cast_sql('hosted')} < {subsumption_pct:d} * {_decimal_cast_sql('a')}"
        )
    )
    word_totals_df = counts.where("phrase = ''").selectExpr("lang", "count AS n")
    scores_df = materialise(filtered_df, "scores")
    joined_df = lookups.join_lookup(
        scores_df, word_totals_df, ["lang"], spread_by="phrase"
    )
    return joined_df.select("lang", "phrase", "a", "l", "r", "n", "score")


def _top_n_per_language(
    scores_df: DataFrame, order_by: list[Column], limit: int
) -> DataFrame:
    """Return the top phrases per language, reducing large inputs in salted rounds to avoid skew."""
    df = scores_df
    n_buckets = scores_df.count() / limit
    while (n_buckets := math.ceil(n_buckets / _LISTS_MERGED_AT_ONCE)) > 1:
        salt = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        df = top_per_group(df, ["lang", salt], order_by, limit).drop("rank")
    return top_per_group(df, ["lang"], order_by, limit)


def find_collocations(
    docs: DataFrame,
    mining: MiningConfig = MiningConfig(),
    subsumption_pct: int = 80,
    per_lang: int = 2_000,
) -> DataFrame:
    """Return the top rows of :func:`score_phrases` per language, with a 1-based ``rank``.

    Ties are broken by descending count, then by the phrase's bytes. Text, nulls and duplicate rows
    are handled as in :func:`frequent_phrases`.
    """
    counts = materialise(frequent_phrases(docs, mining), "frequent-phrases")
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    top_df = _top_n_per_language(
        score_phrases(counts, subsumption_pct), order_by, per_lang
    )
    return top_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
