"""Compute exact token counts for every prefix of every text using dynamic programming.

A prefix is not encoded like the start of the full text: truncating a word changes its merges, and a
longer prefix may even need fewer tokens. However, a token sequence is a text's byte-pair encoding
if and only if every adjacent pair is the encoding of its own characters. Each prefix therefore ends
in the unique token that can follow the last token of the shorter prefix before it, and has one more
token than that prefix. Once the counts are stored, truncation and budget queries are plain SQL.
"""

from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gigatlas.llm.batches import Batches, flatten_values, map_batches, once_per_worker
from gigatlas.llm.corpus import select_id_and_text
from gigatlas.llm.fragments import FragmentCache

# SentencePiece represents spaces with this character, and treats it as a space in the input.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Normalisation, collapsed whitespace or unknown characters would all change this text's count.
_PROBE_TEXT = (
    "  Unbelievably \N{LATIN SMALL LIGATURE FI}ne,\n\t 42  \U0010fffd\U0010fffd "
)
_MAX_REMEMBERED_PAIRS = 600_000
_COUNTS_PER_BATCH = 1 << 18
_NO_TOKEN = -1


class PrefixCounter:
    """Counts prefix tokens for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, definition: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=definition)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(token).replace(_SPACE_MARKER, " "): token
            for token in range(model.get_piece_size())
            if not any(is_reserved(token) for is_reserved in reserved_checks)
        }
        # Index all token suffixes; the search for a last token stops at the first lookup miss.
        self._endings = {
            text[start:]: _NO_TOKEN for text in vocab for start in range(len(text))
        }
        self._endings.update(vocab)
        # A character that never merges separates the model's leading space from the tested pair.
        alphabet = set("".join(vocab))
        self._barrier = next(
            char for char in map(chr, range(0xD800)) if char not in alphabet
        )
        self._barrier_ids = model.encode(self._barrier)
        self._pairs: dict[int, bool] = {}
        self._memo = FragmentCache(map(str.encode, vocab))

        expected = [
            len(model.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
        ]
        if self(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                "prefix counts need BPE with byte fallback and without normalisation"
            )

    def _may_follow(self, before: int, token: int, text: str) -> bool:
        if len(self._pairs) >= _MAX_REMEMBERED_PAIRS:
            self._pairs.clear()
        pair = [token] if before == _NO_TOKEN else [before, token]
        is_valid = self._model.encode(self._barrier + text) == self._barrier_ids + pair
        self._pairs[before << 32 | token] = is_valid
        return is_valid

    def _steps(self, fragments: list[str]) -> Iterator[bytes]:
        """Yield the per-character token count deltas for each fragment."""
        suffixes, pair_cache = self._endings, self._pairs
        for fragment in fragments:
            last_token, last_start, counts = [_NO_TOKEN], [0], [0]
            for end, character in enumerate(fragment, start=1):
                start, is_valid = end - 1, False
                while start and not is_valid:
                    start -= 1
                    token = suffixes.get(fragment[start:end])
                    if token is None:
                        break
                    if token != _NO_TOKEN:
                        is_valid = pair_cache.get(last_token[start] << 32 | token)
                        if is_valid is None:
                            pair_text = fragment[last_start[start] : end]
                            is_valid = self._may_follow(
                                last_token[start], token, pair_text
                            )
                if not is_valid:
                    start = end - 1
                    token = suffixes.get(character, _NO_TOKEN)
                # An out-of-vocabulary character falls back to bytes, and merging restarts after it.
                is_token = token != _NO_TOKEN
                counts.append(
                    counts[start] + (1 if is_token else len(character.encode()))
                )
                last_token.append(token)
                last_start.append(start if is_token else end)
            yield array("h", [curr - prev for prev, curr in pairwise(counts)]).tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's prefix token counts, indexed by prefix length in characters."""
        padded = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        deltas, bounds = flatten_values(self._memo.apply(self._steps, padded), np.int16)
        starts = bounds[:-1]
        counts = deltas.astype(np.int32)
        counts[starts[1:]] -= np.add.reduceat(counts, starts, dtype=np.int32)[:-1]
        for offset in range(0, len(counts), _COUNTS_PER_BATCH):
            chunk = counts[max(offset - 1, 0) : offset + _COUNTS_PER_BATCH]
            chunk[:] = chunk.cumsum(dtype=np.int32)
        # The model prepends a space to every text except the empty string.
        counts[starts] = 0
        return pa.ListArray.from_arrays(bounds, counts)


def count_prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and the ``prefix_tokens`` array for each row.

    ``prefix_tokens[n]`` is the token count of the first ``n`` characters encoded on their own,
    excluding BOS and EOS tokens. A null or empty text yields ``[0]``. Rows are processed
    independently, without a shuffle, even if their ids are null or duplicated. Long texts are
    processed in slices, so only the text and a few bytes per character are held in memory in full.
    """
    counter = once_per_worker(
        docs.sparkSession, PrefixCounter, Path(model_path).read_bytes()
    )

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"]
            columns = [
                batch["doc_id"],
                pc.binary_length(texts).cast(pa.int64()),
                counter()(texts),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "prefix_tokens"])

    schema = "doc_id bigint, n_bytes bigint, prefix_tokens array<int>"
    return map_batches(select_id_and_text(docs), count_tokens, schema)


def total_tokens() -> Column:
    """Return the token count of the full text.

    Applies to the output of :func:`count_prefix_tokens`.
    """
    return F.element_at("prefix_tokens", -1).cast("bigint")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``n_chars`` characters.

    Applies to the output of :func:`count_prefix_tokens`.
    """
    length = F.least(F.greatest(F.lit(n_chars), F.lit(0)), F.size("prefix_tokens") - 1)
    return F.get("prefix_tokens", length.cast("int")).cast("bigint")


def max_prefix_chars(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Applies to the output of :func:`count_prefix_tokens`.
    """
    max_tokens = F.greatest(F.lit(budget), F.lit(0))
    size = F.size("prefix_tokens")
    within_budget = F.transform("prefix_tokens", lambda count: count <= max_tokens)
    position_from_end = F.array_position(F.reverse(within_budget), True)
    return size - F.when(total_tokens() <= max_tokens, 1).otherwise(position_from_end)
