"""Near-duplicate detection with SimHash (Charikar 2002).

Similar texts have fingerprints within a small Hamming distance of each other.
"""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gigatlas.llm.batches import Batches, map_batches
from gigatlas.llm.components import connected_components
from gigatlas.llm.corpus import select_id_and_text, dedupe_by_id, exclude_ids
from gigatlas.llm.hamming import find_hamming_edges
from gigatlas.operators.lookups import join_lookup
from gigatlas.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
# Small enough that a slice's shingle count cannot overflow a 16-bit counter.
_SLICE_BYTES = 120_000
_WORD_END = re.compile(rb"\S*")


def _shingles_by_slice(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield each slice's shingles. Slices end on a word boundary and overlap the previous slice."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WORD_END.match(text, start + _SLICE_BYTES).end()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        start = end
        is_short = is_short and len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*(islice(words, skip, None) for skip in range(shingle_words))),
        )
    if words and is_short:
        yield iter([b" ".join(words)])


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    one shingle, and a text with no words has fingerprint 0. Long texts are hashed in slices, which
    gives the same result and needs only a few megabytes of extra memory.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles_by_slice(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            contents = batch["text"].cast(pa.binary()).to_pylist()
            fingerprints = pa.array(
                [fingerprint(text, shingle_words) for text in contents], pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return map_batches(texts, fingerprint_batches, "doc_id bigint, fingerprint bigint")


def _assign_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialise(
        _compute_fingerprints(texts, shingle_words), "fingerprints"
    )
    # Deduplicate fingerprints so each is searched once, however many documents share it.
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(doc_id) AS node"), F.expr("count(*) AS n")
        ),
        "distinct-fingerprints",
    )
    # One segment per two bits of distance limits each segment's Hamming search radius to one bit.
    edges = find_hamming_edges(nodes, max_distance, n_segments=max_distance // 2 + 1)
    components = (
        nodes.join(connected_components(edges), "node", "left")
        .filter("n > 1 OR parent IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(parent, node) AS component_id")
    )
    return join_lookup(
        fingerprints, components, ["fingerprint"], "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's :func:`fingerprint` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. Null and empty texts have fingerprint 0 and
    are matched like any other. Null and duplicate ids are handled as in
    :func:`~gigatlas.llm.corpus.dedupe_by_id`. Empty input returns no rows.
    """
    return _assign_components(
        dedupe_by_id(select_id_and_text(docs)), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each :func:`find_near_duplicates` component, with all columns."""
    deduped = dedupe_by_id(docs)
    components = _assign_components(
        select_id_and_text(deduped), shingle_words, max_distance
    )
    return exclude_ids(
        deduped, components.filter("doc_id <> component_id").select("doc_id")
    )
