import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gigatlas.llm import manifest, midstates
from gigatlas.llm.manifest import Manifest, build_manifest
from gigatlas.operators import lookups
from tests.llm.brute_force import (
    compute_root_from_proof,
    leaf_hash_reference,
    manifest_reference,
    sha256_hex,
)
from tests.support import make_df, collect_by_key, collect_records

DOCS_SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"
MANIFEST_COLUMNS = ("doc_id", "source", "leaf", "subroot", "root", "proof")
# Synthetic sources with document counts near powers of three. The last two sort differently
# by UTF-8 bytes than by UTF-16 code units.
DOC_COUNTS_BY_SOURCE = {
    None: 2,
    "": 1,
    "a": 3,
    "b": 4,
    "B": 9,
    "c": 10,
    "é": 27,
    "hot": 83,
    "￮": 28,
    "😀": 1,
}
DOCS = [
    {
        "doc_id": 7 * n - 50,
        "source": source,
        "lang": "en",
        "n_chars": n,
        "text": f"café\n{n}",
    }
    for n, source in enumerate(
        source for source, size in DOC_COUNTS_BY_SOURCE.items() for _ in range(size)
    )
]


def normalize_manifest_rows(rows):
    return sorted(repr([row[name] for name in MANIFEST_COLUMNS]) for row in rows)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "manifest")
    build_manifest(make_df(spark, reversed(DOCS), DOCS_SCHEMA), path, tile_height=2)
    return Manifest.load(spark, path)


@given(st.integers(1, 27), st.data())
def test_fold_from_midstates_matches_tree_rebuild(size, data):
    nodes = [sha256_hex(str(n)).encode() for n in range(size)]
    position = data.draw(st.integers(0, size - 1))
    replacement = sha256_hex("other").encode()
    rebuilt_tile = midstates.Tile(
        [*nodes[:position], replacement, *nodes[position + 1 :]], 3
    )
    tile = midstates.Tile(nodes, 3)
    assert tile.fold(position, replacement) == rebuilt_tile.top != tile.top
    assert tile.fold(position, nodes[position]) == tile.top


def test_fold_does_not_rehash_left_siblings(monkeypatch):
    hashed_chunks = []

    class Sha256Spy:
        def __init__(self, state=None):
            self.state = state or hashlib.sha256()
            self.digest = self.state.digest

        def copy(self):
            return Sha256Spy(self.state.copy())

        def update(self, content):
            hashed_chunks.append(content)
            self.state.update(content)

    monkeypatch.setattr(midstates, "sha256", Sha256Spy)
    left, middle, right, replacement = (bytes([letter]) * 64 for letter in b"abcd")
    parent = midstates.ParentNode([left, middle, right])
    hashed_chunks.clear()
    assert (
        parent.fold(1, replacement).decode()
        == hashlib.sha256(left + replacement + right).hexdigest()
    )
    assert hashed_chunks == [replacement + right]


def test_audit_matches_reference_and_detects_all_changes(spark, stored):
    changes = {
        DOCS[0]["doc_id"]: {"text": "café0"},
        DOCS[60]["doc_id"]: {"source": "a"},
    }
    deleted_doc = DOCS[-1]
    added_doc = {**DOCS[1], "doc_id": 10**15}
    modified_docs = [
        doc | changes.get(doc["doc_id"], {}) for doc in [*DOCS[:-1], added_doc]
    ]
    audit_df = stored.audit(make_df(spark, modified_docs, DOCS_SCHEMA))
    proof_root = manifest.root_from_proof(F.col("presented_leaf"), F.col("proof"))
    rows = collect_by_key(audit_df.withColumn("proven", proof_root), "doc_id")

    assert normalize_manifest_rows(rows.values()) == normalize_manifest_rows(
        manifest_reference(DOCS)
    )
    for doc in modified_docs[:-1]:
        row = rows[doc["doc_id"]]
        expected_root = compute_root_from_proof(leaf_hash_reference(doc), row["proof"])
        assert row["folded_root"] == row["proven"] == expected_root
    assert {key for key, row in rows.items() if not row["verified"]} == {
        *changes,
        deleted_doc["doc_id"],
    }
    assert rows[deleted_doc["doc_id"]]["folded_root"] is None
    assert set(
        collect_by_key(
            stored.unlisted(make_df(spark, modified_docs, DOCS_SCHEMA)), "doc_id"
        )
    ) == {*changes, 10**15}


def test_digests_are_independent_of_tile_size_range_size_and_join_strategy(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "_ROWS_NUMBERED_TOGETHER", 25)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    small_tile_manifest = build_manifest(
        make_df(spark, DOCS, DOCS_SCHEMA), str(tmp_path / "split"), tile_height=1
    )
    sources = collect_by_key(small_tile_manifest.sources(), "source")
    assert sources == collect_by_key(stored.sources(), "source")
    assert {
        source: row["n_docs"] for source, row in sources.items()
    } == DOC_COUNTS_BY_SOURCE
    assert small_tile_manifest.tiles.agg(F.max(F.size("digests"))).first()[0] == 3


def test_every_edge_case_row_has_a_verified_leaf(odd_docs, tmp_path):
    docs = odd_docs.withColumns(
        {"n_chars": F.length("text"), "tree": F.lit(1), "leaf": F.lit(2)}
    )
    rows = collect_records(build_manifest(docs, str(tmp_path / "odd")).audit(docs))
    assert normalize_manifest_rows(rows) == normalize_manifest_rows(
        manifest_reference(collect_records(docs))
    )
    assert all(row["verified"] for row in rows)


@pytest.mark.parametrize("size", [0, 1])
def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path, size):
    docs = make_df(spark, DOCS[:size], DOCS_SCHEMA)
    rows = collect_records(build_manifest(docs, str(tmp_path / "few")).audit(docs))
    actual = [(row["root"], row["proof"], row["verified"]) for row in rows]
    assert actual == [(leaf_hash_reference(doc), [], True) for doc in DOCS[:size]]
