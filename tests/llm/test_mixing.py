from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gigatlas.llm import jobs, mixing
from gigatlas.llm.mixing import MixtureConfig
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_rows_preserved, load_texts
from tests.support import make_df, collect_records

DOCS_SCHEMA = "doc_id bigint, domain string, lang string, source string, size bigint"
UNIFORM_WEIGHTS = {"domain": {}, "lang": {}, "source": {}}


def run_mix(spark, docs, config):
    docs_df = make_df(
        spark, [(doc_id, *doc) for doc_id, doc in enumerate(docs)], DOCS_SCHEMA
    )
    return collect_records(mixing.plan_mixture(docs_df, config, n_tokens=F.col("size")))


def count_used_tokens(plan_rows):
    totals = Counter()
    for row in plan_rows:
        totals["/".join(row["path"])] += row["tokens_used"]
    return totals


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    available_tokens = {
        "web/en/small": 50,
        "web/en/large": 9_000,
        "web/fr/tiny": 20,
        "web/de/large": 9_000,
        "web/de/banned": 9_000,
        "books/en/only": 100,
        "code/en/a": 9_000,
        "code/en/b": 9_000,
    }
    docs = [
        (*leaf.split("/"), 10)
        for leaf, size in available_tokens.items()
        for _ in range(size // 10)
    ]
    weights = {
        "domain": {"web": 2},
        "lang": {"web/en": 3},
        "source": {"banned": 0, "b": 4},
    }
    # Books fill only 200 of their 800 tokens, so web and code get 2,000 and 1,000. French fills 40
    # of 400, so English and German get 1,470 and 490. English absorbs the small source's shortfall.
    assert count_used_tokens(
        run_mix(spark, docs, MixtureConfig(weights, tokens=3_200, max_epochs=2))
    ) == {
        "web/en/small": 100,
        "web/en/large": 1_370,
        "web/fr/tiny": 40,
        "web/de/large": 490,
        "books/en/only": 200,
        "code/en/a": 200,
        "code/en/b": 800,
    }


def allocate_budgets_reference(available_tokens, weights, budget, path=()):
    """Split a node's budget by weight, cap exhausted children, and redistribute the remainder."""
    if path in available_tokens:
        return {path: int(budget)}
    capacities = Counter()
    for leaf, n_tokens in available_tokens.items():
        if leaf[: len(path)] == path:
            capacities[leaf[: len(path) + 1]] += n_tokens
    allocations, budgets = {}, {}
    while remaining := [child for child in capacities if child not in allocations]:
        rate = Fraction(budget - sum(allocations.values())) / sum(
            weights[child[-1]] for child in remaining
        )
        targets = {child: rate * weights[child[-1]] for child in remaining}
        allocations |= {
            child: capacities[child]
            for child in remaining
            if capacities[child] < targets[child]
        } or targets
    for child, allocation in allocations.items():
        budgets |= allocate_budgets_reference(
            available_tokens, weights, allocation, child
        )
    return budgets


def compute_sampling_key(seed, epoch, doc_id):
    hash_value = 42
    for value, width in ((seed, 4), (epoch, 4), (doc_id, 8)):
        hash_value = xxh64_intdigest(value.to_bytes(width, "little"), hash_value)
    return hash_value ^ 1 << 63


def test_random_tree_budgets_and_prefixes_match_reference(spark):
    rng = np.random.default_rng(1)
    names = {level: [f"{level}{n}" for n in range(3)] for level in UNIFORM_WEIGHTS}
    paths = zip(
        *(
            rng.choice(choices, 300, p=[0.7, 0.25, 0.05]).tolist()
            for choices in names.values()
        )
    )
    docs = [(*path, int(rng.integers(1, 60))) for path in paths]
    weights = {
        name: int(rng.integers(1, 5)) for level in names.values() for name in level
    }
    leaves = defaultdict(dict)
    for doc_id, (*path, size) in enumerate(docs):
        leaves[tuple(path)][doc_id] = size

    available_tokens = {path: 2 * sum(sizes.values()) for path, sizes in leaves.items()}
    expected = set()
    for path, budget in allocate_budgets_reference(
        available_tokens, weights, 7_001
    ).items():
        position = 0
        for epoch in range(2):
            for doc_id in sorted(
                leaves[path], key=lambda doc_id: compute_sampling_key(42, epoch, doc_id)
            ):
                if position < budget:
                    expected.add((doc_id, epoch, position, budget))
                position += leaves[path][doc_id]
    plan_rows = run_mix(
        spark,
        docs,
        MixtureConfig(
            dict.fromkeys(UNIFORM_WEIGHTS, weights), tokens=7_001, max_epochs=2
        ),
    )
    assert {
        *map(itemgetter("doc_id", "epoch", "position", "leaf_budget"), plan_rows)
    } == expected


def test_hot_leaf_samples_contiguous_prefix_of_seeded_epochs(spark):
    sizes = np.random.default_rng(0).integers(1, 50, 2_000).tolist()
    docs = [("web", "en", "hot", size) for size in sizes]
    config = MixtureConfig(UNIFORM_WEIGHTS, share=2.5)
    plan_rows = sorted(run_mix(spark, docs, config), key=lambda row: row["position"])

    end_offsets = np.cumsum([row["n_tokens"] for row in plan_rows])
    assert [row["position"] for row in plan_rows] == [0, *end_offsets[:-1]]
    assert (
        end_offsets[-2]
        < int(2.5 * sum(sizes))
        == count_used_tokens(plan_rows)["web/en/hot"]
        <= end_offsets[-1]
    )
    epochs = [
        [row["doc_id"] for row in plan_rows if row["epoch"] == epoch]
        for epoch in range(3)
    ]
    assert sorted(epochs[0]) == sorted(epochs[1]) == list(range(2_000))
    assert epochs[0] != epochs[1] and len(set(epochs[2])) == len(epochs[2])

    def sample_doc_ids(mixture_config):
        rows = sorted(
            run_mix(spark, docs, mixture_config), key=lambda row: row["position"]
        )
        return [row["doc_id"] for row in rows]

    prefix_ids = sample_doc_ids(replace(config, share=0.3))
    assert (
        prefix_ids
        == epochs[0][: len(prefix_ids)]
        != sample_doc_ids(replace(config, share=0.3, seed=1))
    )


def test_edge_case_rows_with_budget_exceeding_available_tokens(odd_docs):
    config = MixtureConfig({"lang": {}, "source": {}}, share=100, max_epochs=2)
    plan_rows = collect_records(mixing.plan_mixture(odd_docs, config))
    assert sorted(
        (row["doc_id"], row["epoch"], row["tokens_used"]) for row in plan_rows
    ) == [
        (doc_id, epoch, len(text.split()) + 1)
        for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
        for epoch in (0, 1)
    ]
    assert count_used_tokens(plan_rows)["unknown/unknown"] == 2
    mixed_df = mixing.mix_documents(odd_docs, config)
    assert_rows_preserved(mixed_df, odd_docs, sorted([*EDGE_CASE_TEXTS] * 2))


def test_empty_input_or_zero_token_budget_returns_no_rows(spark):
    assert run_mix(spark, [], MixtureConfig(UNIFORM_WEIGHTS)) == []
    docs = [("a", "b", "c", None), ("a", "b", "d", 0), ("a", "b", "e", 5)]
    assert run_mix(spark, docs, MixtureConfig(UNIFORM_WEIGHTS, tokens=0)) == []


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_negative_or_non_finite_weight(weight):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig({"source": {"a": weight}})


def test_job_meets_domain_weights_and_leaf_budgets(spark, data_dir):
    total_tokens = sum(
        len(text.encode().split()) + 1 for text in load_texts(data_dir).values()
    )
    share_by_domain = Counter()
    tokens_by_leaf = defaultdict(list)
    for row in collect_records(jobs.source_mixture(spark, data_dir)):
        share_by_domain[row["domain"]] += row["tokens_used"] / total_tokens
        tokens_by_leaf[row["lang"], row["source"], row["leaf_budget"]].append(
            row["tokens_used"]
        )
    assert share_by_domain == pytest.approx(
        jobs.TRAINING_MIX.weights["domain"], abs=1e-3
    )
    assert all(
        sum(tokens_used) == budget
        for (*_, budget), tokens_used in tokens_by_leaf.items()
    )
