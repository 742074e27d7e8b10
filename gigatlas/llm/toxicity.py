"""Detect toxic spans and documents with a word-level conditional random field.

The tagger assigns each word a probability of being toxic, and consecutive likely-toxic words form
spans. A document is scored by the peak sum of these probabilities over a sliding window, so one
abusive passage flags a long text while isolated words far apart do not accumulate. A logistic
curve fitted to labelled documents converts that sum into a score.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.llm import crf
from gigatlas.llm.batches import (
    Batches,
    to_binary_array,
    flatten_values,
    map_batches,
    use_small_batches,
)
from gigatlas.llm.corpus import select_id_and_text, sanitised_text
from gigatlas.llm.crf import Chain, ChainModel, minimise_lbfgs
from gigatlas.llm.toxic_labels import (
    TrainingConfig,
    sample_labelled_documents,
    build_labelled_sequences,
)

THRESHOLD = 0.7
WINDOW_WORDS = 200
SLICE_BYTES = 1 << 20
# Any non-alphanumeric ASCII character, or an ideographic space, comma or full stop.
_WORD_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]|\xe3\x80[\x80-\x82]")
_SCORE_SCHEMA = "score double, peak double, spans array<struct<start bigint, end bigint, probability double>>"
# Smoothing term: a window sum far below one toxic word is effectively zero.
_NEGLIGIBLE = 0.25


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all alphanumeric words, each text's offsets into them, and their character spans."""
    content, bounds = flatten_values(pc.binary_replace_slice(texts, 0, 0, " "))
    characters = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), "<U1")
    edges = np.flatnonzero(
        np.diff(np.strings.isalnum(characters), prepend=False, append=False)
    )
    byte_offsets = np.append(np.flatnonzero((content & 0xC0) != 0x80), len(content))
    words_and_separators = to_binary_array(content, np.append(0, byte_offsets[edges]))
    words = words_and_separators.take(np.arange(1, len(edges), 2)).view(pa.string())

    spans = edges.reshape(-1, 2)
    text_starts = np.searchsorted(byte_offsets, bounds)
    word_bounds = np.searchsorted(spans[:, 0], text_starts)
    spans -= np.repeat(text_starts[:-1] + 1, np.diff(word_bounds))[:, None]
    return words, word_bounds, spans


def _slice_text(text: pa.StringScalar) -> Iterator[str]:
    """Split a text at word boundaries into slices of about ``SLICE_BYTES``."""
    content, start = memoryview(text.as_buffer()), 0
    while start < len(content):
        separator = _WORD_SEPARATOR.search(content, start + SLICE_BYTES)
        stop = separator.start() if separator else len(content)
        yield str(content[start:stop], "utf-8")
        start = stop


def _score_words(texts: pa.Array, tagger: ChainModel) -> tuple[np.ndarray, ...]:
    """Return the output of :func:`_words` with each word replaced by its tagger score."""
    words, bounds, spans = _words(texts)
    return tagger.scores(Chain(words, bounds)), bounds, spans


def _score_words_in_slices(
    texts: pa.Array, tagger: ChainModel
) -> tuple[np.ndarray, ...]:
    """Score like :func:`_score_words`, without holding all words of a long text in memory."""
    scores = array("d")
    bounds = [0]
    spans = array("i")
    for text in texts:
        overlap, offset = pa.array([], pa.string()), 0
        for text_slice in _slice_text(text):
            words, _, slice_spans = _words(pa.array([text_slice]))
            words = pa.concat_arrays([overlap, words])
            slice_scores = tagger.scores(Chain(words, np.array([0, len(words)])))
            # Rescore the previous slice's last word now that its right context is known.
            if len(overlap):
                scores[-1] = slice_scores[len(overlap) - 1]
            scores.frombytes(slice_scores[len(overlap) :].tobytes())
            spans.frombytes((slice_spans + offset).astype(np.intc).tobytes())
            overlap = words[-2:]
            offset = offset + len(text_slice)
        bounds.append(len(scores))
    return np.asarray(scores), np.array(bounds), np.asarray(spans).reshape(-1, 2)


def _peak_window_sums(probabilities: np.ndarray, bounds: np.ndarray) -> Iterator[float]:
    """Yield each text's maximum expected number of toxic words in any sliding window."""
    for start, stop in zip(bounds, bounds[1:]):
        peak = 0.0
        for offset in range(start, stop, crf.SLICE_TOKENS):
            sums = probabilities[
                offset : min(offset + crf.SLICE_TOKENS + WINDOW_WORDS, stop)
            ].cumsum()
            sums[WINDOW_WORDS:] -= sums[:-WINDOW_WORDS]
            peak = max(peak, sums.max())
        yield peak


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the logistic curve that maps a text's peak window sum to its score."""

    tagger: ChainModel
    slope: float = 3.0
    intercept: float = 0.0

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        score_fn = (
            _score_words_in_slices if texts.nbytes > 2 * SLICE_BYTES else _score_words
        )
        scores, bounds, word_spans = score_fn(texts, self.tagger)
        probabilities = self.tagger.marginals(scores, bounds)
        peaks = np.fromiter(_peak_window_sums(probabilities, bounds), float)

        is_toxic = probabilities >= 0.5
        has_previous, has_next = crf.neighbour_masks(bounds)
        first_words = np.flatnonzero(is_toxic & ~(np.roll(is_toxic, 1) & has_previous))
        last_words = np.flatnonzero(is_toxic & ~(np.roll(is_toxic, -1) & has_next))
        span_offsets = np.array(
            [word_spans[first_words, 0], word_spans[last_words, 1]], np.int64
        )
        span_fields = [*span_offsets, np.maximum.reduceat(probabilities, first_words)]
        spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "probability"])
        return {
            "score": _sigmoid(
                self.slope * np.log(peaks + _NEGLIGIBLE) + self.intercept
            ),
            "peak": peaks,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_words, bounds), spans
            ),
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``peak`` window sum and toxic ``spans``.

    A span has zero-based character offsets ``start`` and ``end`` (exclusive) and its highest word
    ``probability``. Scores depend only on the text. Null, empty and wordless texts get the lowest
    score, rows with null or duplicate ids are scored normally, and empty input returns no rows.
    Long texts are tagged in slices with identical results, using about 30 bytes of memory per word.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], **model(batch["text"])})

    return map_batches(
        select_id_and_text(docs), score_batches, f"doc_id bigint, {_SCORE_SCHEMA}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below the threshold, unchanged (no shuffle)."""

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(model(texts)["score"])

    use_small_batches(docs.sparkSession)
    return docs.filter(toxicity_score(sanitised_text()) < threshold)


def fit_token_tagger(
    sequences: DataFrame, penalty: float = TrainingConfig.penalty
) -> ToxicityModel:
    """Fit the tagger on ``tokens``, ``tags`` and ``importance``; the sample must fit in memory."""
    sample = sequences.select("tokens", "tags", "importance").toArrow()
    tokens, tags, weights = (column.combine_chunks() for column in sample.columns)
    lengths = pc.list_value_length(tokens).to_numpy()
    chain = Chain(tokens.flatten(), np.append(0, lengths.cumsum()))
    is_toxic = tags.flatten().to_numpy(zero_copy_only=False)
    return ToxicityModel(
        ChainModel.fit(chain, is_toxic, np.repeat(weights, lengths), penalty)
    )


def calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Return the model calibrated (Platt 1999) on :func:`sample_labelled_documents` output."""
    scored_df = score_toxicity(sample, model).join(sample.drop("text"), "doc_id")
    table = scored_df.selectExpr("peak", "int(toxic) AS toxic", "importance").toArrow()
    peaks, toxic, weights = (
        column.to_numpy() for column in table.sort_by("peak").columns
    )
    targets = np.where(
        toxic, 1 - 1 / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2)
    )
    features = np.stack([np.log(peaks + _NEGLIGIBLE), np.ones(len(peaks))])
    initial_params = np.array([model.slope, model.intercept])

    # Weak L2 regularisation towards the initial values keeps the fit well defined on small samples.
    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params @ features
        scaled_delta = (params - initial_params) / 10
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        errors = weights * (_sigmoid(logits) - targets)
        return (
            log_loss + scaled_delta @ scaled_delta / 2,
            features @ errors + scaled_delta / 10,
        )

    slope, intercept = minimise_lbfgs(loss, initial_params)
    return replace(model, slope=float(slope), intercept=float(intercept))


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that ``labels`` marks as ``toxic`` 0 or 1.

    Features come from the text only. Without toxic examples, the model flags nothing as toxic.
    """
    sample = sample_labelled_documents(docs, labels, config)
    return calibrate(
        fit_token_tagger(build_labelled_sequences(sample, config), config.penalty),
        sample,
    )
