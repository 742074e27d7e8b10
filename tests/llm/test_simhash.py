import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gigatlas.llm import batches, components, hamming, jobs, simhash
from tests.llm.brute_force import (
    near_dedup_reference,
    simhash_reference,
    connected_components_reference,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    load_texts,
    edge_case_text_strategy,
)
from tests.support import make_df


def test_job_matches_all_pairs_reference(spark, edited_dir):
    fingerprints = {
        n: simhash_reference(text) for n, text in load_texts(edited_dir).items()
    }
    component_ids = near_dedup_reference(fingerprints)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in sorted(fingerprints)
    ]
    assert sorted(map(tuple, jobs.near_copies(spark, edited_dir).collect())) == expected


def test_handles_edge_case_rows(odd_docs):
    fingerprints = {n: simhash_reference(text) for n, text in EDGE_CASE_TEXTS.items()}
    actual = simhash.find_near_duplicates(odd_docs).collect()
    assert sorted((row.doc_id, row.fingerprint % 2**64) for row in actual) == sorted(
        fingerprints.items()
    )
    assert {row.doc_id: row.component_id for row in actual} == near_dedup_reference(
        fingerprints
    )
    assert_rows_preserved(
        simhash.drop_near_duplicates(odd_docs), odd_docs, [1, 4, 5, 6, 8]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []


@given(edge_case_text_strategy, st.integers(1, 12))
def test_fingerprint_is_independent_of_slice_size(text, slice_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
        assert simhash.fingerprint(text.encode()) % 2**64 == simhash_reference(text)


def test_fingerprinting_20_mb_text_has_low_memory_overhead():
    text = b"antidisestablishment " * 1_000_000
    tracemalloc.start()
    actual, (_, peak_bytes) = simhash.fingerprint(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == simhash.fingerprint(text[:63]) and peak_bytes < 5 << 20


def test_only_ascii_is_lowercased_and_tied_bits_are_zero():
    assert simhash.fingerprint("A B É".encode()) == simhash.fingerprint(
        "a b É".encode()
    )
    assert simhash.fingerprint("a b É".encode()) != simhash.fingerprint(
        "a b é".encode()
    )
    common_bits = simhash.fingerprint(b"a b c") & simhash.fingerprint(b"b c d")
    assert simhash.fingerprint(b"a b c d") == common_bits


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "max_bucket"),
    [(3, 2, 1_024), (3, 2, 30), (4, 2, 1_024), (5, 3, 150), (0, 1, 1_024)],
)
def test_hamming_edge_components_match_reference(
    spark, max_distance, n_segments, max_bucket
):
    rng = np.random.default_rng(0)

    def flip_random_bits(fingerprint, n_bits, bit_width):
        return fingerprint ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, n_bits, replace=False)
        )

    centres = rng.integers(2**64, size=40, dtype="u8").tolist()
    scattered = {
        flip_random_bits(centre, n % 5, 64) for centre in centres for n in range(8)
    }
    # These fingerprints share their upper 32 bits, so they all map to the same bucket.
    skewed = {flip_random_bits(centres[0], 6, 32) for _ in range(400)}
    skewed |= {
        flip_random_bits(fingerprint, 3, 64) for fingerprint in sorted(skewed)[::2]
    }
    fingerprints = dict(enumerate(sorted(scattered | skewed)))

    signed_rows = [
        (node, int(np.uint64(value).view("i8"))) for node, value in fingerprints.items()
    ]
    fingerprints_df = make_df(spark, signed_rows, "node bigint, fingerprint bigint")
    edges = hamming.find_hamming_edges(
        fingerprints_df, max_distance, n_segments, max_bucket
    ).collect()
    assert connected_components_reference(fingerprints, edges) == near_dedup_reference(
        fingerprints, max_distance
    )


def test_dense_cluster_edge_count_is_linear_in_size(spark):
    fingerprints_df = spark.range(2_048).selectExpr("id AS node", "id AS fingerprint")
    edges = hamming.find_hamming_edges(fingerprints_df, 3).collect()
    assert set(connected_components_reference(range(2_048), edges).values()) == {0}
    assert len(edges) < 10 * 2_048


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 20)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    isolated_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    nodes = np.random.default_rng(0).permutation(150).tolist()
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], neighbour) for neighbour in nodes[101:]),
    ]
    actual = components.connected_components(
        make_df(isolated_session, edges * 2, components.EDGE_SCHEMA)
    )
    roots = connected_components_reference(nodes, edges)
    expected = [(node, root) for node, root in roots.items() if node > root]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_rebatching_never_splits_a_group():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    rebatched = batches.rebatch_by_group(
        pa.table({"key": keys}).to_batches(2), ["key"], about_rows=3
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 1],
        [2] * 5,
        [3],
        [4, 4],
    ]
