import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gigatlas.llm import jobs, packing
from tests.llm.brute_force import concat_and_chunk_reference, pieces_of
from tests.llm.corpora import EDGE_CASE_ROWS, load_texts
from tests.support import assert_same_rows, make_df, collect_records


def best_fit_offsets_reference(lengths, capacity):
    """Return best-fit bin packing offsets by scanning all sequences for each piece."""
    fill_levels = np.zeros(len(lengths), int)
    offsets = []
    for length in lengths:
        best_index = np.where(
            fill_levels + length <= capacity, fill_levels, -1
        ).argmax()
        offsets.append(int(fill_levels[best_index]))
        fill_levels[best_index] += length
    return offsets


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_finds_best_fit_sequence(case):
    capacity, lengths = case
    sequences = packing.OpenSequences(capacity)
    offsets = [sequences.place(length)[1] for length in lengths]
    assert offsets == best_fit_offsets_reference(lengths, capacity)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.OpenSequences(8).place(9)


def test_job_packs_all_pieces_as_efficiently_as_best_fit_decreasing(
    spark, data_dir, library_ids
):
    rows = collect_records(jobs.packing_plan(spark, data_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc_id, text in load_texts(data_dir).items()
        for piece in pieces_of(doc_id, [*library_ids(text), 0], 2_048)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    reference_offsets = best_fit_offsets_reference(
        sorted((row["length"] for row in rows), reverse=True), 2_048
    )
    assert len(concat_and_chunk_reference(rows, 2_048)) == reference_offsets.count(0)


def test_edge_case_rows_are_packed_and_assembled_into_sequences(
    odd_docs, byte_bpe, library_ids
):
    pieces = packing.split_into_pieces(odd_docs, byte_bpe, end_id=0, capacity=500)
    conflicting_columns = dict.fromkeys(
        ["group", "row", "offset", "sequence_id"], F.lit("other")
    )
    packed = packing.pack_best_fit(
        pieces.withColumns(conflicting_columns), 500, n_documents=len(EDGE_CASE_ROWS)
    )
    rows = collect_records(packed)
    assert {(row["group"], row["row"]) for row in rows} == {("other", "other")}
    expected = [
        piece
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for piece in pieces_of(doc_id, [*library_ids(text), 0], 500)
    ]
    assert sorted((tuple(row.values())[:5] for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_records(packing.assemble_sequences(packed))
    } == {
        sequence_id: b"".join(piece["ids"] for piece in sequence_pieces)
        for sequence_id, sequence_pieces in concat_and_chunk_reference(
            rows, 500
        ).items()
    }


def test_empty_input_returns_no_rows(no_docs, byte_bpe):
    assert (
        packing.pack_best_fit(
            packing.split_into_pieces(no_docs, byte_bpe, 0, 8), 8, 0
        ).collect()
        == []
    )


def test_grouped_packing_is_close_to_global_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 12_000).astype(int) % 2_048 + 1
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = make_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed = packing.pack_best_fit(pieces, 2_048, len(rows), per_group=3_000).toArrow()
    n_global_sequences = best_fit_offsets_reference(
        sorted(lengths, reverse=True), 2_048
    ).count(0)
    assert (
        len(concat_and_chunk_reference(collect_records(packed), 2_048))
        <= 1.002 * n_global_sequences
    )
    assert_same_rows(
        packing.pack_best_fit(pieces.repartition(7), 2_048, len(rows), 3_000), packed
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_pieces_with_null_or_duplicate_ids_are_distributed_evenly(spark, doc_id):
    rows = [(doc_id, 0, (60, 40)[checksum % 2], checksum) for checksum in range(8_000)]
    pieces = make_df(
        spark, rows, "doc_id bigint, piece int, length bigint, checksum bigint"
    )

    def count_groups_and_sequences(salt_columns):
        packed = packing.pack_best_fit(pieces, 100, len(rows), 1_000, salt_columns)
        sequences = concat_and_chunk_reference(collect_records(packed), 100)
        return len({sequence_id % 8 for sequence_id in sequences}), len(sequences)

    assert count_groups_and_sequences([])[0] <= 2
    assert count_groups_and_sequences(["checksum"]) == (
        8,
        pytest.approx(4_000, rel=0.04),
    )
