import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gigatlas.llm import crf, jobs, toxicity
from gigatlas.llm.toxic_labels import TrainingConfig, sample_labelled_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
)
from tests.support import make_df, collect_by_key, collect_records

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used as toxic tokens.
INSULTS = ("grumpfish", "wügglehead", "zxquib")


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    for length in range(1, 10):
        scores, couplings = rng.normal(0, 3, (2, length))
        couplings[0] = 0
        tags = np.array(list(product((0, 1), repeat=length)))
        pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tags @ scores + pairs @ couplings)
        marginals, pair_marginals, log_z = crf.forward_backward(scores, couplings)
        assert marginals == pytest.approx(weights @ tags / weights.sum())
        assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())
        assert log_z.sum() == pytest.approx(np.log(weights.sum()))


def test_long_sequence_with_extreme_scores_does_not_overflow():
    scores = np.repeat([50.0, -50.0], 100_000)
    marginals, _, _ = crf.forward_backward(scores, np.full(len(scores), 20.0))
    assert marginals == pytest.approx((scores > 0).astype(float), abs=1e-9)


def test_lbfgs_converges_on_ill_conditioned_problem():
    scales = np.geomspace(1, 1_000, 8)
    target = np.arange(8.0)

    def loss_and_gradient(x):
        return scales @ (x - target) ** 2 / 2, scales * (x - target)

    assert crf.minimise_lbfgs(loss_and_gradient, np.zeros(8)) == pytest.approx(
        target, abs=0.02
    )


def test_token_tagger_learns_context_dependent_spans(spark):
    phrases = {
        "you wet sock": [0, 1, 1],
        "wet grass here": [0, 0, 0],
        "my left sock": [0, 0, 0],
    }
    rows = [
        (
            [*generate_text(n, 2).split(), *phrase.split()],
            [False, False, *map(bool, tags)],
            1.0,
        )
        for n in range(30)
        for phrase, tags in phrases.items()
    ]
    schema = "tokens array<string>, tags array<boolean>, importance double"
    model = toxicity.fit_token_tagger(make_df(spark, rows, schema))
    texts = ["😀 so, you WET  sock!", "wet grass, left sock", "you wet", "sock"]
    spans = model(pa.array(texts))["spans"].to_pylist()
    assert [texts[0][span["start"] : span["end"]] for span in spans[0]] == ["WET  sock"]
    assert spans[1] == spans[3] == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean and toxic documents with labels; a third are near-duplicates of one toxic document."""
    texts = [
        generate_text(n, 80) + (f" {' so '.join(INSULTS)}" if n % 5 == 0 else "")
        for n in range(400)
    ]
    texts += [f"{texts[0]} {generate_text(n, 1)}" for n in range(200)]
    labels = [(n, int(INSULTS[0] in text)) for n, text in enumerate(texts)]
    edge_case_labels = [(1, None), (None, 1), (2, 7), (0, 0), (9_999, 1)]
    return make_df(spark, enumerate(texts), DOCS_SCHEMA), make_df(
        spark, [*labels, *edge_case_labels], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit(*labelled)


def test_finds_toxic_span_offsets_at_end_of_long_text(spark, model):
    texts = [
        f"{LONG_TEXT} é {', '.join(INSULTS).upper()}",
        LONG_TEXT,
        generate_text(0, 80),
    ]
    rows = collect_by_key(
        toxicity.score_toxicity(make_df(spark, enumerate(texts), DOCS_SCHEMA), model),
        "doc_id",
    )
    assert [rows[n]["score"] >= toxicity.THRESHOLD for n in range(3)] == [
        True,
        False,
        False,
    ]
    span_text = " ".join(
        texts[0][span["start"] : span["end"]] for span in rows[0]["spans"]
    )
    assert span_text.lower().replace(",", "").split() == list(INSULTS)


def forward_backward_reference(words, tagger):
    """Compute marginals with textbook two-tag forward-backward and per-word feature lookups."""
    scores = np.full(len(words), tagger.bias)
    for name, (offset, start, stop) in crf.TEMPLATES.items():
        values, weights = tagger.weights[name]
        feature_weights, shifted_words = (
            dict(zip(values.to_pylist(), weights)),
            ["", *words, ""][1 + offset :],
        )
        scores += [
            feature_weights.get(word[start:stop], 0)
            for word in shifted_words[: len(words)]
        ]
    emissions = np.stack([np.ones(len(words)), np.exp(scores)], axis=1)
    transitions = np.array([[1, 1], [1, np.exp(tagger.coupling)]])
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for i in range(1, len(words)):
        forward[i] *= forward[i - 1] @ transitions / forward[i - 1].sum()
        next_weights = emissions[-i] * backward[-i]
        backward[-i - 1] = transitions @ next_weights / next_weights.sum()
    return (forward * backward)[:, 1] / (forward * backward).sum(axis=1)


def test_scores_match_sliding_window_reference_and_threshold_is_inclusive(spark, model):
    texts = [
        f" {generate_text(n, gap)} ".join(INSULTS)
        for n, gap in enumerate([1, 98, 99, 198, 199, 400])
    ]
    docs = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    rows = collect_by_key(toxicity.score_toxicity(docs, model), "doc_id")
    for n, text in enumerate(texts):
        marginals = forward_backward_reference(text.split(), model.tagger)
        peak = max(marginals[i : i + 200].sum() for i in range(len(marginals)))
        score = 1 / (1 + np.exp(-model.slope * np.log(peak + 0.25) - model.intercept))
        assert (rows[n]["peak"], rows[n]["score"]) == pytest.approx((peak, score))
    single_doc_df = docs.filter("doc_id = 5")
    (scored_row,) = toxicity.score_toxicity(single_doc_df, model).collect()
    assert toxicity.drop_toxic(
        single_doc_df, model, threshold=scored_row.score
    ).isEmpty()


def test_scores_edge_case_rows_independently_and_keeps_non_toxic_rows(
    odd_docs, no_docs, model
):
    rows = collect_records(toxicity.score_toxicity(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] < 0.1 and row["spans"] == [] for row in rows)
    assert toxicity.score_toxicity(no_docs, model).collect() == []

    toxic_df = odd_docs.filter("doc_id = 4").replace("one", " ".join(INSULTS), "text")
    filtered_df = toxicity.drop_toxic(odd_docs.union(toxic_df), model)
    assert filtered_df.columns[4:] == list(CONFLICTING_COLUMNS)
    assert sorted(map(tuple, filtered_df.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )


@pytest.mark.parametrize("condition", ["toxic = 0 AND doc_id > 0", "false"])
def test_scores_are_low_without_toxic_training_examples(labelled, condition):
    docs, labels = labelled
    model = toxicity.fit(docs, labels.filter(condition))
    assert model(pa.array([" ".join(INSULTS), LONG_TEXT]))["score"].max() < 0.1


def test_sample_is_capped_and_importance_weighted(labelled):
    sample = collect_records(
        sample_labelled_documents(*labelled, TrainingConfig(max_documents=40))
    )
    assert len(sample) == 80
    assert sum(row["importance"] for row in sample if row["toxic"]) == 280


def test_job_meets_precision_and_recall_targets_on_held_out_labels(
    spark, data_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in labels if is_held_out(row["doc_id"])
    }
    # Flip the held-out labels so that any leakage into training fails the test.
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in ground_truth)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    rows = collect_by_key(jobs.toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows.values())
    flagged_labels = [
        toxic for doc_id, toxic in ground_truth.items() if rows[doc_id]["predicted"]
    ]
    assert sum(flagged_labels) >= 0.8 * sum(ground_truth.values())
    assert np.mean(flagged_labels) >= 0.9
