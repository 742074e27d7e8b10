"""Extract word n-grams from a stream of texts within one task, in blocks of bounded size."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from gigatlas.llm.batches import Batches, to_binary_array, flatten_values

# Spaces and breaks both delimit words, but an n-gram never spans a break.
_SPACES, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_LETTER = b"[^%s]" % re.escape(_SPACES + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_IS_LETTER = ~np.isin(np.arange(256), list(_SPACES + _BREAKS))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(encoded: pa.DictionaryArray) -> np.ndarray:
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


class Block:
    """A tokenized chunk of texts. Words past ``owned_bytes`` are lookahead and start no n-gram."""

    def __init__(
        self,
        content: np.ndarray,
        owned_bytes: int,
        text_offsets: np.ndarray,
        groups: pa.Array,
    ) -> None:
        word_bounds = np.flatnonzero(
            np.diff(_IS_LETTER[content], prepend=False, append=False)
        )
        starts = word_bounds[::2]
        words_and_gaps = to_binary_array(
            _LOWER_CASE[content], np.append(word_bounds, len(content))
        )
        self._words = words_and_gaps.take(
            np.arange(0, len(word_bounds), 2)
        ).dictionary_encode()
        self._n_own = np.searchsorted(starts, owned_bytes)

        words_per_text = np.diff(np.searchsorted(starts, text_offsets))
        text_indices = np.repeat(np.arange(len(groups)), words_per_text)
        self._groups = groups.dictionary_encode().take(text_indices)
        # True where no break separates a word from the previous one.
        self._carries_on = np.append(np.ones(len(starts), bool), False)
        self._carries_on[
            np.searchsorted(starts, np.flatnonzero(_IS_BREAK[content]))
        ] = False

    def hashed(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(n, start indices, hashes)`` for each n-gram length. Hashes include the group.

        A 0-gram is emitted before every word, so its count is the total number of words.
        """
        word_hashes = _hash_words(self._words)
        starts = np.arange(self._n_own)
        hashes = _hash_words(self._groups)[starts]
        yield 0, starts, hashes
        for offset in range(max_words):
            if offset:
                can_extend = self._carries_on[starts + offset]
                starts = starts[can_extend]
                hashes = hashes[can_extend]
            hashes = (
                hashes ^ (hashes >> np.uint64(29))
            ) * _ODD_MULTIPLIER + word_hashes[starts + offset]
            yield offset + 1, starts, hashes

    def spelled(self, n_words: int, starts: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Decode and count the n-grams at ``starts``, keeping ``key`` collisions separate."""
        word_ids = {
            f"word_{n}": self._words.indices.take(starts + n) for n in range(n_words)
        }
        ngrams = pa.table(
            {"group": self._groups.indices.take(starts), "key": keys, **word_ids}
        )
        counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [self._words.dictionary.take(counts[name]) for name in word_ids]
        empty = pa.repeat(b"", counts.num_rows)
        return pa.table(
            {
                "key": counts["key"],
                "group": self._groups.dictionary.take(counts["group"]),
                "phrase": pc.binary_join_element_wise(*words, b" ") if words else empty,
                "count": counts["count_all"],
            }
        )


def coalesce_batches(batches: Batches, max_bytes: int) -> Batches:
    """Concatenate consecutive batches while their combined size stays within ``max_bytes``."""
    buffer = []
    for batch in batches:
        if buffer and sum(part.nbytes for part in (*buffer, batch)) > max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def iter_blocks(batches: Batches, max_words: int, block_bytes: int) -> Iterator[Block]:
    """Split batches of ``group`` and ``text`` into blocks of about ``block_bytes``.

    Each text must end in a break. Blocks end on a word boundary and include enough lookahead words
    to complete their last n-grams.
    """
    tail_pattern = re.compile(
        b"(%s*)(?:[%s]+%s+){0,%d}" % (_LETTER, _SPACES, _LETTER, max_words - 1)
    )
    for batch in coalesce_batches(batches, block_bytes):
        (content, offsets), start = flatten_values(batch["text"]), 0
        while start < len(content):
            tail = tail_pattern.match(content, min(start + block_bytes, len(content)))
            chunk = content[start : tail.end()]
            yield Block(chunk, tail.end(1) - start, offsets - start, batch["group"])
            start = tail.end(1)
