"""Map-side Bloom filtering against a large key set, so only possible matches are shuffled."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.sources.scratch import materialise

# A 64-bit word and its index take 16 bytes, which caps a filter at 16 MB.
MAX_WORDS = 1 << 20
# The filter uses only the low five bytes of a hash, so the rest need not be shuffled.
_HASH_MASK = (1 << 40) - 1


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's word index and three-bit mask. Shift amounts use only their low six bits."""
    masked_hash = key_hash.bitwiseAND(_HASH_MASK)
    shifts = (F.shiftright(masked_hash, offset).cast("int") for offset in (22, 28, 34))
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (F.call_function("shiftleft", one, shift) for shift in shifts)
    return F.pmod(key_hash, F.lit(MAX_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter over 64-bit hashes, stored as a DataFrame of words.

    There are no false negatives. The false positive rate rises as the filter fills, so rows that
    pass still need an exact comparison.
    """

    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, key_hash: Column) -> "KeyFilter":
        word_index, mask = _word_index_and_mask(key_hash)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(materialise(words, "key-filter"))

    @classmethod
    def of_repeated(cls, rows: DataFrame, key_hash: Column) -> "KeyFilter":
        """Build a filter of the duplicate hashes in ``rows``. Only hashes are shuffled."""
        counts = rows.groupBy(key_hash.bitwiseAND(_HASH_MASK).alias("_hash")).count()
        return cls.of(counts.filter("count > 1"), F.col("_hash"))

    def passing(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self._joined(rows, key_hash, "left_semi")

    def rejected(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return self._joined(rows, key_hash, "left_anti")

    def _joined(self, rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(key_hash)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self.words), might_contain, how)
