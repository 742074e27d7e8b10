"""Tests that processing long texts in slices does not change the results."""

import tracemalloc
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gigatlas.llm import crf, fragments, jobs, toxicity
from gigatlas.llm.encoding import ID_TYPE, Encoder
from gigatlas.llm.token_counts import PrefixCounter
from tests.llm.corpora import generate_text, edge_case_text_strategy

PASSAGE = f" {generate_text(1, 1_500)}, café 😀."
REPEATS = 20_000_000 // len(PASSAGE)
text_batch_strategy = st.lists(edge_case_text_strategy, min_size=1, max_size=5)


@pytest.fixture(scope="module")
def encoder(byte_bpe):
    return Encoder(Path(byte_bpe).read_bytes())


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(Path(jobs.tokenizer_file(jobs.PIECE_BPE)).read_bytes())


@pytest.fixture(scope="module")
def model():
    """Build a tagger with synthetic weights that score the dummy word ``zxquib`` as toxic."""
    vocab = pa.array(["zxquib", "", *"aeslrt01", "the", "ing"])
    rng = np.random.default_rng(0)
    weights = {
        name: (vocab, np.append(4.0, rng.normal(2, 2, len(vocab) - 1)))
        for name in crf.TEMPLATES
    }
    return toxicity.ToxicityModel(crf.ChainModel(weights, bias=-12.0, coupling=2.5))


def measure_peak_memory(func, text):
    """Return the result for one text and peak Python/NumPy memory as a multiple of its size."""
    texts = pa.array([text])
    tracemalloc.start()
    try:
        return func(texts), tracemalloc.get_traced_memory()[1] / texts.nbytes
    finally:
        tracemalloc.stop()


def assert_same_assessment(actual, expected):
    assert actual["peak"] == pytest.approx(expected["peak"])
    assert actual["spans"].type == expected["spans"].type
    assert actual["spans"].offsets == expected["spans"].offsets
    for span, expected_span in zip(
        *(result["spans"].flatten().to_pylist() for result in (actual, expected))
    ):
        assert span == pytest.approx(expected_span, rel=1e-9)


@settings(deadline=None, max_examples=200)
@given(texts=text_batch_strategy, size=st.integers(1, 9))
def test_token_ids_and_counts_are_independent_of_slice_size(
    encoder, counter, library_ids, texts, size
):
    expected_counts = counter(pa.array(texts))
    with patch.object(fragments, "SLICE_BYTES", size):
        assert counter(pa.array(texts)) == expected_counts
        actual = encoder(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
        *map(library_ids, texts)
    ]


@settings(deadline=None, max_examples=150)
@given(texts=text_batch_strategy, n_bytes=st.integers(1, 9), n_words=st.integers(1, 4))
def test_toxic_spans_are_independent_of_slice_size(model, texts, n_bytes, n_words):
    with patch.object(toxicity, "WINDOW_WORDS", 3):
        expected = model(pa.array(texts))
        with patch.object(toxicity, "SLICE_BYTES", n_bytes):
            with patch.object(crf, "SLICE_TOKENS", n_words):
                assert_same_assessment(model(pa.array(texts)), expected)


def test_encodes_20mb_text_with_bounded_memory(encoder, library_ids):
    (ids,), peak_memory_ratio = measure_peak_memory(encoder, PASSAGE * REPEATS)
    expected = np.tile(library_ids(PASSAGE), REPEATS)
    assert np.array_equal(np.frombuffer(ids.as_buffer(), ID_TYPE), expected)
    assert peak_memory_ratio < 4


def test_counts_tokens_in_20mb_text_with_bounded_memory(counter):
    (counts,), peak_memory_ratio = measure_peak_memory(counter, PASSAGE * REPEATS)
    deltas = np.diff(counts.values.to_numpy()).reshape(REPEATS, -1)
    expected_deltas = np.diff(counter(pa.array([PASSAGE * 2])).values)[len(PASSAGE) :]
    assert (deltas[1:] == expected_deltas).all()
    assert peak_memory_ratio < 7


def test_tags_20mb_text_with_bounded_memory(model):
    text = f"{PASSAGE * REPEATS} zxquib zxquib{PASSAGE}"
    actual, peak_memory_ratio = measure_peak_memory(model, text)
    (span,) = actual["spans"][0].as_py()
    assert text[span["start"] : span["end"]] == "zxquib zxquib"
    assert actual["peak"] == pytest.approx(
        model(pa.array([text[-3 * len(PASSAGE) :]]))["peak"]
    )
    assert peak_memory_ratio < 6
