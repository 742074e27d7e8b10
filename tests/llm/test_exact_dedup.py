from unittest.mock import Mock

import pytest

from gigatlas.llm import exact_dedup, jobs, sql
from gigatlas.llm.exact_dedup import ChunkingConfig
from gigatlas.operators import lookups
from tests.llm.brute_force import exact_dedup_reference
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    run_duckdb_query,
    generate_text,
    load_texts,
)
from tests.support import assert_same_rows, column, make_df

DOCS_SCHEMA = "doc_id bigint, text string"


def test_job_matches_sql_and_reference(spark, data_dir):
    expected = run_duckdb_query(sql.statement("exact_copies"), data_dir, "documents")
    actual = jobs.exact_copies(spark, data_dir)
    assert_same_rows(actual, expected)
    assert set(map(tuple, actual.collect())) == exact_dedup_reference(
        load_texts(data_dir)
    )


def test_handles_edge_case_rows(odd_docs):
    actual = exact_dedup.find_exact_duplicates(odd_docs).collect()
    assert sorted(map(tuple, actual)) == sorted(exact_dedup_reference(EDGE_CASE_TEXTS))
    assert_rows_preserved(
        exact_dedup.drop_exact_duplicates(odd_docs), odd_docs, [1, 3, 4, 5, 6, 8, 9]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.find_exact_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 0], ids=["broadcast", "salted shuffle"]
)
def test_chunk_hash_collisions_do_not_merge_distinct_texts(
    spark, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 10)
    similar_texts = [
        "a b",
        "b a",
        "a b ",
        " a b",
        "ab",
        "a\xa0b",
        "a\x0b\x0cb",
        "a b a b",
        "abcdefgh",
    ]
    similar_texts += [".", "..", "a.b", "a. b", "a.\nb", "a.\x85b", "a。b", "b.a"]
    texts = dict(
        enumerate(
            [
                *similar_texts,
                *(generate_text(seed % 60, 2) for seed in range(90)),
                *["hot"] * 50,
            ]
        )
    )
    config = ChunkingConfig(mean_sentences=2, max_bytes=4, hash_bits=1)
    actual = exact_dedup.find_exact_duplicates(
        make_df(spark, texts.items(), DOCS_SCHEMA), config
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(exact_dedup_reference(texts))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = ". ".join([*(generate_text(seed, 10) for seed in range(300)), "é" * 9_000])
    chunks = exact_dedup.split_into_chunks(
        make_df(spark, [(1, text), (2, f"some new words {text}")], DOCS_SCHEMA)
    )
    original, edited = (
        column(chunks.filter(f"doc_id = {n}"), "chunk", "position") for n in (1, 2)
    )
    assert b"".join(original) == text.encode()
    assert len(original) > 10 and max(map(len, original)) == ChunkingConfig.max_bytes
    assert original[1:] == edited[-len(original) + 1 :]


def test_only_duplicate_chunks_are_compared_bytewise(spark, monkeypatch):
    spy = Mock(side_effect=exact_dedup._ambiguous_hashes)
    monkeypatch.setattr(exact_dedup, "_ambiguous_hashes", spy)
    texts = {
        n: ". ".join(generate_text(50 * n + i, 8) for i in range(50))
        for n in range(100)
    }
    texts |= {100: texts[0], 101: f"Another opening. {texts[1]}"}
    actual = exact_dedup.find_exact_duplicates(
        make_df(spark, texts.items(), DOCS_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(exact_dedup_reference(texts))
    assert {row["doc_id"] for row in spy.call_args.args[0].collect()} == {
        0,
        1,
        100,
        101,
    }
