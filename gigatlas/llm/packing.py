"""Best-fit packing (Ding et al. 2024): build training sequences without unnecessary truncation.

Pieces are placed longest first, each into the open sequence with the least capacity that fits it.
The algorithm is inherently sequential, so pieces are hash-partitioned into fixed-size groups that
are packed independently. Each group has the same length distribution as the corpus, so packing
efficiency is close to that of a global pass.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.llm.batches import Batches, to_binary_array, map_batches
from gigatlas.llm.corpus import select_id_and_text
from gigatlas.llm.encoding import make_document_encoder

DOCUMENTS_PER_GROUP = 20_000
# Above this many groups, each task packs several groups sequentially.
_MAX_TASKS = 100_000


class OpenSequences:
    """Open sequences indexed by remaining capacity, using a segment tree over all capacities.

    Each node stores the maximum remaining capacity in its subtree. The best fit is the leftmost
    leaf with enough capacity, found in a single descent from the root.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence, or a new one, and return (sequence id, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._most_room[1] >= length:
            remaining = self._tightest(length)
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only their first piece may be short. A
    null or empty text yields one piece containing ``end_id``. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and the binary ``ids``. Long
    texts are encoded in slices, so only the text and its token ids are held in memory in full.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids, doc_bounds = encode(batch["text"])
            n_pieces = -(-np.diff(doc_bounds) // capacity)
            doc_index = np.repeat(np.arange(batch.num_rows), n_pieces)
            remaining_pieces = (
                n_pieces.cumsum()[doc_index] - 1 - np.arange(len(doc_index))
            )
            piece_bounds = np.append(
                0, doc_bounds[doc_index + 1] - capacity * remaining_pieces
            )
            pieces = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": (n_pieces[doc_index] - 1 - remaining_pieces).astype(np.int32),
                "start": piece_bounds[:-1] - doc_bounds[doc_index],
                "length": np.diff(piece_bounds),
                "ids": to_binary_array(token_ids, piece_bounds),
            }
            yield pa.record_batch(pieces)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_id_and_text(docs), split_batches, schema)


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    n_documents: int,
    per_group: int = DOCUMENTS_PER_GROUP,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each :func:`split_into_pieces` row a ``sequence_id`` and a contiguous ``offset``.

    Other columns are passed through, so drop ``ids`` first if only the packing plan is needed.
    Existing ``sequence_id`` and ``offset`` columns are replaced. ``n_documents`` only sets the
    number of groups. Ties on length are broken by ``doc_id`` and ``piece``, so the result does not
    depend on input partitioning. Each task streams its group and keeps only the open sequences in
    memory.

    Every row is packed, including those with a null id, and empty input returns no rows. Duplicate
    documents are packed once per occurrence, as multi-epoch mixtures require. If ids may be null or
    duplicated, pass columns that distinguish those pieces in ``spread_by``, such as a checksum or
    an epoch. Pieces that also match on these columns end up in the same group.
    """
    n_groups = max(math.ceil(n_documents / per_group), 1)
    key_columns = ["doc_id", "piece", *spread_by]
    group = F.pmod(F.xxhash64(*key_columns, "length"), F.lit(n_groups)).cast("int")
    unassigned = pieces.drop("sequence_id", "offset")
    grouped = unassigned.select(group.alias("group"), F.struct("*").alias("row"))

    def pack_batches(batches: Batches) -> Batches:
        current_group = sequences = None
        for batch in batches:
            groups, placements = batch["group"].to_numpy(), []
            for group_id, length in zip(
                groups.tolist(), batch["row"].field("length").to_pylist()
            ):
                if group_id != current_group:
                    current_group = group_id
                    sequences = OpenSequences(capacity)
                placements.append(sequences.place(length))
            local_sequence_ids, offsets = (
                np.array(placements, np.int64).reshape(-1, 2).T
            )
            columns = [batch["row"], local_sequence_ids * n_groups + groups, offsets]
            yield pa.record_batch(columns, ["row", "sequence_id", "offset"])

    n_tasks = min(n_groups, _MAX_TASKS)
    sorted_pieces = grouped.repartitionById(n_tasks, "group").sortWithinPartitions(
        "group", F.desc("row.length"), *(F.col("row")[name] for name in key_columns)
    )
    schema = grouped.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    return map_batches(sorted_pieces, pack_batches, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_best_fit` rows by sequence into ``ids``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
