"""Fragment caching, so that each distinct word is tokenized once rather than per occurrence.

If a byte pair appears in no vocabulary token, no token can span it. Splitting a text at all such
pairs gives fragments, mostly words, that byte-pair encoding handles independently. Fragments repeat
so often in a corpus that few of them need to go through the tokenizer.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from gigatlas.llm.batches import BATCH_BYTES, to_binary_array, flatten_values

Compute = Callable[[list[str]], Iterable[bytes]]

# These two limits cap the cache at about 100 MB. Uncached fragments are recomputed each time.
MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 24
SLICE_BYTES = 2 * BATCH_BYTES
_FRAGMENTS_PER_RUN = 200

_MAY_CUT, _HOLDS_NEXT = 1, 2


def _byte_pairs(content: np.ndarray) -> np.ndarray:
    return (content[:-1].astype(np.uint16) << 8) | content[1:]


class FragmentCache:
    """Splits texts into fragments and caches the result for each fragment.

    Texts are never split inside a character or any of the ``tokens``, after a character in
    ``never_after``, or before a character in ``never_before``.
    """

    def __init__(
        self, tokens: Iterable[bytes], never_after: str = "", never_before: str = ""
    ) -> None:
        self._known: dict[bytes, bytes] = {}
        rules = np.full((256, 256), _MAY_CUT, np.uint8)
        # UTF-8 never uses the byte 0xFF, and 0x80 to 0xBF are continuation bytes.
        rules.flat[_byte_pairs(np.frombuffer(b"\xff".join(tokens), np.uint8))] = 0
        rules[:, 0x80:0xC0] = 0
        rules[:, [character.encode()[0] for character in never_before]] = 0
        for *leading, last in map(str.encode, never_after):
            if leading:
                rules[leading[-1], last] = _HOLDS_NEXT
            else:
                rules[last, :] = 0
        self._rules = rules.ravel()

    def apply(self, compute: Compute, texts: pa.Array) -> pa.Array:
        """Apply ``compute`` to each text's fragments and concatenate the results in order.

        Apart from the input and output, only one slice's fragments are held in memory at a time.
        """
        content, offsets = flatten_values(texts)
        output = bytearray()
        output_offsets = np.zeros(len(offsets), np.int64)
        for splits in self._cuts(content, offsets):
            fragments = to_binary_array(content, splits).dictionary_encode()
            distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
            results = pa.array(self._results(compute, distinct), pa.large_binary())
            slice_output, ends = flatten_values(results.take(fragments.indices))
            completed = slice(*np.searchsorted(offsets, splits[[0, -1]], "right"))
            output_offsets[completed] = (
                len(output) + ends[np.searchsorted(splits, offsets[completed])]
            )
            output += slice_output.data
        return to_binary_array(np.frombuffer(output, np.uint8), output_offsets)

    def runs(self, content: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Concatenate fragments into fewer strings, joining only at valid split points."""
        rules = np.insert(self._rules[_byte_pairs(content)], 0, 0)
        boundaries = offsets[1:-1]
        ends_run = (rules[boundaries] != _MAY_CUT) | (
            rules[boundaries - 1] == _HOLDS_NEXT
        )
        ends_run[_FRAGMENTS_PER_RUN::_FRAGMENTS_PER_RUN] = True
        run_offsets = np.concatenate([offsets[:1], boundaries[ends_run], offsets[-1:]])
        return (
            to_binary_array(content, run_offsets)
            .cast(pa.string())
            .to_numpy(False)
            .tolist()
        )

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the offsets of the fragments ending in each slice. Slicing does not affect them."""
        last_split = 0
        for start in range(0, len(content), SLICE_BYTES):
            # A split point depends on the two bytes before it and the one after.
            context_start = max(start - 1, 0)
            stop = start + SLICE_BYTES
            rules = self._rules[_byte_pairs(content[context_start : stop + 1])]
            is_split = np.zeros(len(rules) + 2, bool)
            is_split[1:-1] = rules == _MAY_CUT
            is_split[2:-1] &= rules[:-1] != _HOLDS_NEXT
            is_split[start - context_start] = False
            is_split[offsets[(start < offsets) & (offsets <= stop)] - context_start] = (
                True
            )
            splits = np.append(last_split, context_start + np.flatnonzero(is_split))
            if len(splits) > 1:
                yield splits
            last_split = splits[-1]

    def _results(self, compute: Compute, fragments: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, fragments))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(misses, compute([fragments[i].decode() for i in misses])):
            results[i] = result
            if len(fragments[i]) <= _MAX_CACHED_LENGTH:
                cache[fragments[i]] = result
        # Common fragments tend to be cached early, so evict the newest entries first.
        if len(cache) > MAX_CACHE_ENTRIES:
            while len(cache) > 0.8 * MAX_CACHE_ENTRIES:
                cache.popitem()
        return results
