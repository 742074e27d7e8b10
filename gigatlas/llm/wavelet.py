"""Wavelet matrix (Claude, Navarro and Ordóñez 2015) for storing a shard's token ids.

Bit plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that
bit, zeros first, plane 1 holds their next bit, and so on. The planes take no more space than the
ids, and rank and select queries map a position down or up through them in one step per plane.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Planes are split into blocks of eight 64-bit words. Storing each block's rank adds 1/16 overhead.
_WORDS, _BLOCK_BITS = 8, 512
_POSITIONS_PER_CHUNK = 1 << 16


def _iter_permutation_chunks(
    bits: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield a stable partition in cache-sized chunks: (offset, relative positions, destination)."""
    cursors = [0, len(bits) - np.count_nonzero(bits)]
    for offset in range(0, len(bits), _POSITIONS_PER_CHUNK):
        chunk = bits[offset : offset + _POSITIONS_PER_CHUNK]
        for bit, positions in enumerate(map(np.flatnonzero, (~chunk, chunk))):
            yield offset, positions, slice(cursors[bit], cursors[bit] + len(positions))
            cursors[bit] += len(positions)


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes[level, block]`` holds a block's words; ``ranks`` counts the set bits before it."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        level_ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros((max_id.bit_length(), cls._blocks(len(ids)), _WORDS), "<u8")
        buffer = np.empty_like(level_ids)
        bits = np.empty(len(level_ids), bool)
        for shift, plane in zip(reversed(range(len(planes))), planes):
            np.not_equal(np.bitwise_and(level_ids, 1 << shift, out=buffer), 0, out=bits)
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8).reshape(-1)[: len(packed)] = packed
            for offset, positions, destination in _iter_permutation_chunks(bits):
                level_ids[offset:].take(positions, out=buffer[destination], mode="clip")
            level_ids, buffer = buffer, level_ids
        ones = np.bitwise_count(planes).sum(axis=2, dtype="<u4")
        return cls(len(ids), planes, ones.cumsum(axis=1, dtype="<u4") - ones)

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        n_blocks = cls._blocks(length)
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _WORDS)
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    @staticmethod
    def _blocks(length: int) -> int:
        """Return the block count, including an empty sentinel whose rank is the total popcount."""
        return -(-length // _BLOCK_BITS) + 1

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def _bit_of(self, token: int | np.ndarray, level: int) -> int | np.ndarray:
        return (token >> (len(self.planes) - 1 - level)) & 1

    def _down(self, level: int, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map the positions of ids with the given bits to the next plane using a rank query."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        shifts = 64 - np.clip(bit_offset[:, None] - 64 * np.arange(_WORDS), 0, 64)
        prefix = self.planes[level, block] << shifts.astype(np.uint64)
        ones = self.ranks[level, block] + np.bitwise_count(prefix).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _up(self, level: int, bit: int, positions: np.ndarray) -> np.ndarray:
        """Invert :meth:`_down` using a select query, for ids that share ``bit`` at this level."""
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        target_rank = positions - bit * self._zeros(level)
        block = np.searchsorted(block_ranks, target_rank, side="right") - 1
        target_rank -= block_ranks[block]

        words = self.planes[level, block] if bit else ~self.planes[level, block]
        counts = np.bitwise_count(words).astype(np.int64)
        precedes_target = counts.cumsum(axis=1) <= target_rank[:, None]
        word_index = precedes_target.sum(axis=1)
        target_rank -= (counts * precedes_target).sum(axis=1)

        target_words = np.take_along_axis(words, word_index[:, None], axis=1)
        bits = np.unpackbits(target_words.view(np.uint8), axis=1, bitorder="little")
        bit_offset = (bits.cumsum(axis=1, dtype=np.uint8) <= target_rank[:, None]).sum(
            axis=1
        )
        return _BLOCK_BITS * block + 64 * word_index + bit_offset

    def _final_ranges(
        self, tokens: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Map each token's occurrences in ``[start, stop)`` to their range after the last plane."""
        fits_bit_width = tokens >> len(self.planes) == 0
        low = np.full(len(tokens), start)
        high = np.where(fits_bit_width, stop, start)
        for level in range(len(self.planes)):
            bits = self._bit_of(tokens, level)
            low = self._down(level, bits, low)
            high = self._down(level, bits, high)
        return low, high

    def access(self, start: int, stop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(positions, ids)`` for the range ``[start, stop)``, in chunks."""
        for offset in range(start, stop, _POSITIONS_PER_CHUNK):
            requested = positions = np.arange(
                offset, min(offset + _POSITIONS_PER_CHUNK, stop)
            )
            ids = np.zeros(len(requested), np.int64)
            for level, plane in enumerate(self.planes):
                bits = (
                    plane.view(np.uint8).reshape(-1)[positions >> 3] >> (positions & 7)
                ) & 1
                ids = 2 * ids + bits
                positions = self._down(level, bits, positions)
            yield requested, ids

    def count(self, tokens: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Count the occurrences of each token in ``[start, stop)``."""
        low, high = self._final_ranges(tokens, start, stop)
        return high - low

    def locate(self, token: int) -> Iterator[np.ndarray]:
        """Yield all positions of a token in ascending order, in chunks."""
        (low,), (high,) = self._final_ranges(np.array([token]), 0, self.length)
        for offset in range(low, high, _POSITIONS_PER_CHUNK):
            positions = np.arange(offset, min(offset + _POSITIONS_PER_CHUNK, high))
            for level in reversed(range(len(self.planes))):
                positions = self._up(level, self._bit_of(token, level), positions)
            yield positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids in their original order by inverting each plane's permutation."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(ids)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            packed = self.planes[level].view(np.uint8)
            zeros = self._zeros(level)
            bits = np.unpackbits(packed, count=self.length, bitorder="little").view(
                bool
            )
            buffer, ids = ids, buffer
            buffer[zeros:] |= 1 << shift
            for offset, positions, source in _iter_permutation_chunks(bits):
                ids[offset:][positions] = buffer[source]
        return ids
