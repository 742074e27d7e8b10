"""Mergeable Misra-Gries summaries (Agarwal, Cormode, Huang, Phillips, Wei and Yi 2012).

A summary of capacity k over a stream with total count m never overestimates a key's count and
underestimates it by at most m / (k + 1), regardless of the order in which summaries are merged.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Buffer this multiple of the capacity before merging, so most of a merge's work is on new keys.
_BUFFER_FACTOR = 8


class Summary(NamedTuple):
    """Distinct keys and their counters, each at most ``error`` below the true count."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count could be at least ``threshold``."""
        return self.keys[self.counts + self.error >= threshold]


def capacity_for(total_count: int, threshold: int) -> int:
    """Return a capacity that keeps the error below ``threshold``, so no heavy hitter is dropped."""
    return total_count // threshold + 1


def merge(summaries: Sequence[Summary], capacity: int) -> Summary:
    """Sum counters by key, subtract the (capacity + 1)-th largest, and keep the positive ones."""
    keys = np.concatenate([summary.keys for summary in summaries])
    counts = np.concatenate([summary.counts for summary in summaries], dtype=np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    totals = np.add.reduceat(counts[order], starts)
    n_excess = len(totals) - capacity
    decrement = (
        int(np.partition(totals, n_excess - 1)[n_excess - 1]) if n_excess > 0 else 0
    )
    keep_mask = totals > decrement
    error = decrement + sum(summary.error for summary in summaries)
    return Summary(keys[starts[keep_mask]], totals[keep_mask] - decrement, error)


def merge_stream(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge one or more summaries, buffering only a small multiple of ``capacity`` keys."""
    buffer, n_keys = [], 0
    for summary in summaries:
        buffer.append(summary)
        n_keys += len(summary.keys)
        if n_keys > _BUFFER_FACTOR * capacity:
            buffer = [merge(buffer, capacity)]
            n_keys = len(buffer[0].keys)
    return merge(buffer, capacity)
