import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gigatlas.llm import jobs, token_counts
from tests.llm.corpora import EDGE_CASE_ROWS, load_texts, edge_case_text_strategy
from tests.support import make_df, collect_records


@pytest.fixture(scope="module")
def model_path():
    return jobs.tokenizer_file(jobs.PIECE_BPE)


@pytest.fixture(scope="module")
def count(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_path):
    with open(model_path, "rb") as file:
        return token_counts.PrefixCounter(file.read())


def prefix_token_counts_reference(count_tokens, text):
    return [count_tokens(text[:end]) for end in range(len(text) + 1)]


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=5))
def test_prefix_counts_match_sentencepiece(counter, count, texts):
    expected = [prefix_token_counts_reference(count, text) for text in texts]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_handles_long_runs_and_full_pair_cache(
    counter, count, small_data_dir, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_REMEMBERED_PAIRS", 100)
    repetitive_texts = [" " * 70 + "x", "=" * 70, "a" * 70, "internationalisations" * 5]
    texts = [
        *repetitive_texts,
        *(text for text in load_texts(small_data_dir).values() if len(text) < 450),
    ]
    expected = [prefix_token_counts_reference(count, text) for text in texts]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_job_counts_tokens_per_document(spark, data_dir, count):
    texts = load_texts(data_dir)
    rows = collect_records(jobs.document_token_counts(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert any(row["over_limit"] for row in rows)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_chars in map(dict.values, rows):
        text = texts[doc_id]
        assert (n_bytes, n_tokens) == (len(text.encode()), count(text))
        assert over_limit == (n_tokens > 4_096) == (prefix_chars < len(text))
        assert not over_limit or count(text[:prefix_chars]) <= 4_096 < count(
            text[: prefix_chars + 1]
        )


def test_counts_tokens_for_each_edge_case_row(odd_docs, no_docs, model_path, count):
    counts_df = token_counts.count_prefix_tokens(odd_docs, model_path)
    actual = counts_df.select("doc_id", token_counts.total_tokens()).collect()
    expected = [(doc_id, count(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert token_counts.count_prefix_tokens(no_docs, model_path).collect() == []


def test_prefix_queries_are_exact_with_non_monotonic_counts(spark, model_path, count):
    text = "Unbelievably international 😀 considerations"
    counts = prefix_token_counts_reference(count, text)
    assert counts != sorted(counts)
    docs = make_df(spark, [(1, text)], "doc_id bigint, text string")
    queries_df = token_counts.count_prefix_tokens(docs, model_path).withColumn(
        "n", F.expr("explode(sequence(-1, 50))")
    )
    n = F.col("n")
    results_df = queries_df.select(
        n, token_counts.max_prefix_chars(n), token_counts.tokens_in_prefix(n)
    )
    for limit, n_chars, n_tokens in results_df.collect():
        assert n_chars == max(
            end
            for end, prefix_tokens in enumerate(counts)
            if prefix_tokens <= max(limit, 0)
        )
        assert n_tokens == count(text[: max(limit, 0)])
