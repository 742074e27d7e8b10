"""Encode whole texts into token ids that exactly match the ``tokenizers`` library's output."""

import json
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gigatlas.llm.batches import to_binary_array, flatten_values, once_per_worker
from gigatlas.llm.fragments import FragmentCache

# An ``ids`` column is binary and holds packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The byte-level split pattern uses a lookahead after whitespace and keeps these contractions whole.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001)))) + chr(0x180E)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether tokenization depends only on the byte-level split pattern and BPE merges."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        spec["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _vocab_token_bytes(spec: dict) -> list[bytes]:
    """Return each token's raw bytes. The vocabulary maps unprintable bytes to U+0100 onwards."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, start=0x100))
    vocab_tokens = (token.translate(byte_decoder) for token in spec["model"]["vocab"])
    added_tokens = (token["content"] for token in spec["added_tokens"])
    return [
        *(token.encode("latin-1", "ignore") for token in vocab_tokens),
        *(token.encode() for token in (*added_tokens, *_CONTRACTIONS)),
    ]


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None if they may not sum to the text length."""
    vocab = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_every_byte = vocab.keys() >= set(ByteLevel.alphabet())
    if not (has_every_byte and all(token.content.isascii() for token in added_tokens)):
        return None
    return np.bincount([*vocab.values()], [*map(len, vocab)]).astype(np.int64)


class Encoder:
    """Encodes batches of texts. With plain byte-level BPE, only uncached fragments are encoded."""

    def __init__(self, definition: bytes) -> None:
        # A task has one core, but by default the library would use all of the executor's cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        self._memo = None
        if _is_plain_byte_bpe(spec):
            self._memo = FragmentCache(
                _vocab_token_bytes(spec), _WHITE_SPACE, never_before="'"
            )
            self._sizes = _token_byte_lengths(self._tokenizer)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for batch in batched(texts, 1_000):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _ids_in_runs(self, fragments: list[str]) -> Iterator[bytes]:
        """Encode concatenated fragments to reduce call overhead, then split ids by byte length."""
        for batch in batched(fragments, 20_000):
            content, offsets = flatten_values(pa.array(batch, pa.large_string()))
            ids = np.frombuffer(
                b"".join(self._ids(self._memo.runs(content, offsets))), ID_TYPE
            )
            token_ends = self._sizes[ids].cumsum()
            yield from to_binary_array(
                ids, token_ends.searchsorted(offsets, "right")
            ).to_numpy(False)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._memo:
            return self._memo.apply(
                self._ids if self._sizes is None else self._ids_in_runs, texts
            )
        return pa.array(self._ids(texts.to_pylist()), pa.binary())


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that encodes texts into flat token ids and per-text offsets.

    ``eos_id`` is appended to every text, so an empty text encodes to that id alone. No other
    special tokens are added, but any that appear literally in a text are recognised. The
    tokenizer's JSON file is broadcast, so executors do not need a local copy.
    """
    get_encoder = once_per_worker(spark, Encoder, Path(tokenizer_path).read_bytes())

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = flatten_values(get_encoder()(texts), ID_TYPE)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    return encode
