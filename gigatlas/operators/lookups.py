"""Joins against lookups: by broadcast after a check of their size, and by salted shuffle beyond."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.operators.key_filters import KeyFilter
from gigatlas.sources.scratch import materialise

StopWords = tuple[str, ...] | DataFrame

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 20_000
MAX_WORD_LIST = 200_000
MAX_LITERAL_WORDS = 2_000
_KEY_SLOTS = 500_000
# Using more salts than shuffle partitions would only add replicated rows.
_MAX_SALTS = 10_000


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as 8 bytes per column plus the string size of variable-length columns."""
    variable_length_types = ("string", "binary", "array", "map", "struct")
    lengths = [
        F.coalesce(F.octet_length(rows[name].cast("string")), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype.startswith(variable_length_types)
    ]
    return sum(lengths, F.lit(8 * len(rows.columns)).cast("bigint"))


def can_broadcast(materialised: DataFrame) -> bool:
    """Return whether a table is within the broadcast row and byte limits."""
    n_rows, n_bytes = materialised.agg(
        F.count("*"), F.sum(_estimate_row_bytes(materialised))
    ).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so that both sides hash consistently."""
    return F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``rows`` to mitigate skew.

    The salt is derived from the ``spread_by`` column, and only the rows of ``other`` that match
    hot keys are replicated. Reads ``rows`` twice.
    """
    # Hash keys into a fixed number of buckets to bound the broadcast size for any number of hot
    # keys. A cold key in a hot bucket is salted too, which does not change the result.
    bucket = F.pmod(_key_hash(rows, keys), F.lit(_KEY_SLOTS)).alias("_slot")
    hot_buckets = (
        rows.groupBy(*keys)
        .agg(F.expr(f"least(ceil(count(*) / {ROWS_PER_SALT}), {_MAX_SALTS}) AS _salts"))
        .filter("_salts > 1")
        .groupBy(bucket)
        .agg(F.max("_salts").alias("_salts"))
    )
    salt_counts = F.broadcast(materialise(hot_buckets, "hot-keys"))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", bucket).join(salt_counts, "_slot", "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_slot", "_salts")

    salted = add_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated = add_salt(other, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_materialised(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Join rows to a materialised lookup by broadcast, or by salted join if it is too large.

    For a salted inner join, a Bloom filter drops most unmatched rows before the shuffle.
    """
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if how == "inner":
        key_hash = _key_hash(rows, keys)
        rows = KeyFilter.of(lookup, key_hash).passing(rows, key_hash)
    return salted_join(rows, lookup, keys, how, spread_by)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Materialise a lookup and join rows to it, shuffling only if it is too large to broadcast."""
    return join_materialised(rows, materialise(lookup, "lookup"), keys, how, spread_by)


def prepare_join_keys(materialised: DataFrame) -> DataFrame:
    """Broadcast the keys for a semi or anti join if they fit, else deduplicate to avoid skew."""
    return (
        F.broadcast(materialised)
        if can_broadcast(materialised)
        else materialised.distinct()
    )


def find_contained_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Pair each text with every phrase it contains.

    Both inputs must have a single column, and the texts must be distinct. Each text is exploded
    into substrings of every phrase length, which are equi-joined to the phrases. The cost
    therefore scales with the texts rather than with the cross product of texts and phrases.
    """
    (text_col,), (phrase_col,) = texts.columns, phrases.columns
    # Binary values can be sliced at any offset without a scan. A digest serves as the join key so
    # that a long text isn't copied alongside each of its substrings.
    hashed = texts.selectExpr(
        text_col, f"binary({text_col}) AS bytes", f"unhex(sha2({text_col}, 256)) AS id"
    )
    phrase_lengths = phrases.agg(F.collect_set(F.octet_length(phrase_col))).scalar()
    matches = (
        hashed.select("id", "bytes", F.explode(phrase_lengths).alias("width"))
        .filter("width <= length(bytes)")
        .selectExpr("*", "explode(sequence(1, length(bytes) - width + 1)) AS start")
        .selectExpr("id", "substr(bytes, start, width) AS piece")
        .join(
            phrases.selectExpr(f"binary({phrase_col}) AS piece"), "piece", "left_semi"
        )
        .distinct()
    )
    return hashed.join(matches, "id").selectExpr(
        text_col, f"string(piece) AS {phrase_col}"
    )


def collect_word_list(entries: DataFrame) -> pa.Table | None:
    """Collect a curated list, such as rule phrases, for use in an expression.

    Returns None if the list exceeds :data:`MAX_WORD_LIST` rows.
    """
    collected = entries.limit(MAX_WORD_LIST + 1).toArrow()
    return collected if collected.num_rows <= MAX_WORD_LIST else None


def resolve_stop_words(stop_words: DataFrame) -> StopWords:
    """Return stop words as a tuple if few enough to inline in a query plan, else as a DataFrame."""
    words = stop_words.select("word").dropna()
    collected = words.limit(MAX_LITERAL_WORDS + 1).toArrow()["word"]
    return (
        tuple(collected.to_pylist())
        if len(collected) <= MAX_LITERAL_WORDS
        else words.distinct()
    )
