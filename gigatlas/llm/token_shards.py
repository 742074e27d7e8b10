"""Store a tokenized corpus in shards that can be queried without decoding them.

``<path>/shards`` has one Zstandard-compressed Parquet file per shard. Its single row holds a
:mod:`~gigatlas.llm.wavelet` matrix of consecutive documents' token ids, and each document's end
offset. Spark writes these files, so any file system is supported and task retries leave no
duplicates. Each task writes a run of consecutive shards. ``<path>/directory``, written last, maps
each file to its position range, so range queries read only the files they need.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.llm.batches import Batches, to_binary_array, map_batches
from gigatlas.llm.corpus import select_id_and_text, dedupe_by_id
from gigatlas.llm.encoding import ID_TYPE, make_document_encoder
from gigatlas.llm.wavelet import WaveletMatrix
from gigatlas.operators.lookups import join_materialised
from gigatlas.operators.ranks import running_totals
from gigatlas.sources.scratch import materialise

SHARD_TOKENS = 1 << 22
_SHARD_SCHEMA = (
    "run bigint, start_in_run bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_ends array<bigint>, planes binary, ranks binary"
)
_SHARD_KEY = "struct(run, start_in_run) AS shard"
_UNBOUNDED_END = 1 << 62
_MAX_NAMED_FILES = 10_000

# A batch of encoded documents: (document ids, token counts, concatenated token ids).
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def _fill_shards(encoded: Iterator[Encoded], shard_tokens: int) -> Iterator[Encoded]:
    """Group whole documents into shards, flushing each once it reaches ``shard_tokens`` tokens."""
    buffer, remaining = [], shard_tokens
    for doc_ids, lengths, ids in encoded:
        while len(ids) >= remaining:
            ends = lengths.cumsum()
            n_docs = np.searchsorted(ends, remaining) + 1
            buffer.append((doc_ids[:n_docs], lengths[:n_docs], ids[: ends[n_docs - 1]]))
            shard = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            remaining = shard_tokens
            yield shard
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[ends[n_docs - 1] :]
        buffer.append((doc_ids, lengths, ids))
        remaining -= len(ids)
    if remaining < shard_tokens:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _shard_rows(shards: Iterator[Encoded]) -> Batches:
    """Serialise one task's shards as rows. The run is identified by its first document id."""
    run_id, start = None, 0
    for doc_ids, lengths, ids in shards:
        run_id = doc_ids[0] if run_id is None else run_id
        matrix = WaveletMatrix.of(ids)
        row = {
            "run": run_id,
            "start_in_run": start,
            "n_tokens": len(ids),
            "doc_ids": doc_ids,
            "doc_ends": lengths.cumsum(),
            "planes": matrix.planes.tobytes(),
            "ranks": matrix.ranks.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])
        start += len(ids)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each document, append ``end_id`` and write shards in ascending ``doc_id`` order.

    Texts are shuffled once and encoded once. A document is never split across shards, so a very
    long one makes its shard larger, although it is encoded in slices of bounded size. A null or
    empty text encodes to just ``end_id``. Null and duplicate ids are handled as in
    :func:`~gigatlas.llm.corpus.dedupe_by_id`. Empty input produces no shards. ``path`` must not
    already contain shards.
    """
    spark = docs.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, end_id)

    def encode_batches(batches: Batches) -> Iterator[Encoded]:
        for batch in batches:
            ids, bounds = encode(batch["text"])
            yield batch["doc_id"].to_numpy().copy(), np.diff(bounds), ids

    def build_shards(batches: Batches) -> Batches:
        return _shard_rows(_fill_shards(encode_batches(batches), shard_tokens))

    texts = dedupe_by_id(select_id_and_text(docs))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = map_batches(ordered, build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        f"{path}/shards", compression="zstd"
    )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    sizes = shards.selectExpr(
        _SHARD_KEY, "n_tokens AS n", "_metadata.file_name AS file"
    )
    offsets = running_totals(materialise(sizes, "shard-sizes"), [], "shard")
    directory = offsets.selectExpr(
        "shard", "file", "n_below AS start", "n_below + n AS stop"
    )
    directory.write.parquet(f"{path}/directory")
    return TokenShards(spark, path)


@dataclass(frozen=True)
class _Shard:
    """A shard loaded in a task. ``doc_bounds`` are relative to its corpus position ``start``."""

    start: int
    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "_Shard":
        buffers = (row[name].as_buffer() for name in ("planes", "ranks"))
        return cls(
            row["start"].as_py(),
            row["doc_ids"].values.to_numpy(),
            np.append(0, row["doc_ends"].values),
            WaveletMatrix.from_bytes(row["n_tokens"].as_py(), *buffers),
        )

    def part_of(self, start: int, stop: int) -> tuple[int, int]:
        """Convert a corpus position range to a local range, clipped to this shard."""
        return max(start - self.start, 0), min(stop - self.start, self.matrix.length)

    def describe(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        doc_index = np.searchsorted(self.doc_bounds, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_index],
            "offset": positions - self.doc_bounds[doc_index],
        }


class TokenShards:
    """Query interface for stored shards. A ``position`` is a token's zero-based corpus offset."""

    _PLACE = "position bigint, doc_id bigint, offset bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = f"{path}/shards"
        self._directory = spark.read.parquet(f"{path}/directory")

    def _overlapping(self, start: int, stop: int) -> DataFrame:
        """Return the shards that overlap ``[start, stop)``, each with its own ``start`` position."""
        entries = self._directory.filter(
            f"start < {stop} AND stop > {start} AND {start} < {stop}"
        )
        paths = [self._folder]
        if (start, stop) != (0, _UNBOUNDED_END):
            files = entries.select("file").limit(_MAX_NAMED_FILES + 1).collect()
            if len(files) <= _MAX_NAMED_FILES:
                paths = [f"{self._folder}/{file}" for (file,) in files]
        shards = (
            self._spark.read.schema(_SHARD_SCHEMA)
            .parquet(*paths)
            .selectExpr("*", _SHARD_KEY)
        )
        return join_materialised(
            shards, entries.select("shard", "start"), ["shard"], spread_by="run"
        )

    def _ask(
        self,
        query_shard: Callable[[_Shard], Iterator[dict]],
        schema: str,
        start: int = 0,
        stop: int = _UNBOUNDED_END,
    ) -> DataFrame:
        def query_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(pa.record_batch, query_shard(_Shard.from_row(row)))

        return map_batches(self._overlapping(start, stop), query_batches, schema)

    def documents(self) -> DataFrame:
        """Return each document's ``start`` position, ``n_tokens`` and binary ``ids``."""

        def decode_docs(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids": to_binary_array(
                    shard.matrix.decode().astype(ID_TYPE), shard.doc_bounds
                ),
            }

        return self._ask(
            decode_docs, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token``, ``doc_id`` and ``offset`` at each position in ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            for positions, ids in shard.matrix.access(*shard.part_of(start, stop)):
                yield {**shard.describe(positions), "token": ids}

        return self._ask(read_tokens, f"{self._PLACE}, token bigint", start, stop)

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int = _UNBOUNDED_END
    ) -> DataFrame:
        """Return the ``count`` of each given token in ``[start, stop)``, omitting zero counts."""
        token_ids = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token": token_ids,
                "n": shard.matrix.count(token_ids, *shard.part_of(start, stop)),
            }

        shard_counts = self._ask(
            count_tokens, "token bigint, n bigint", start, stop
        ).filter("n > 0")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and document ``offset``."""

        def locate_token(shard: _Shard) -> Iterator[dict]:
            return map(shard.describe, shard.matrix.locate(token))

        return self._ask(locate_token, self._PLACE)
