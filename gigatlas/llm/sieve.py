"""Drop most non-matching rows without a shuffle, using a fixed-size broadcast Bloom filter."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.sources.scratch import materialise

# Each 64-bit word takes 16 bytes including its index, so the filter never exceeds 16 MB.
MAX_WORDS = 1 << 20


def _word_index_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's word index and two-bit mask. Each shift uses only a hash's low six bits."""
    hashes = (F.hash(F.lit(seed), key) for seed in range(2))
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in hashes
    )
    return F.pmod(F.xxhash64(key), F.lit(MAX_WORDS)), bit_a.bitwiseOR(bit_b)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter (Putze et al. 2007) on column ``key``, stored as a table of words.

    There are no false negatives, and the false positive rate is about 10% at ten million keys.
    With far more keys the filter saturates and passes every row: still correct, but ineffective.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a Bloom filter from a single-column DataFrame, which may contain duplicates."""
        (key,) = keys.columns
        word_index, mask = _word_index_and_mask(keys[key])
        words = keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
        return cls(key, materialise(words, "sieve"))

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, keeping all columns and avoiding a shuffle."""
        word_index, mask = _word_index_and_mask(rows[self.key])
        condition = (self.words["word"] == word_index) & (
            self.words["bits"].bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self.words), condition, "left_semi")
