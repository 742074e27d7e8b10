"""Tests for consecutive row numbering using bitmaps, with a shuffle-based fallback."""

import pytest

from gigatlas.operators import ranks
from tests.support import make_df, count_shuffled_rows

SEQS = [-(2**63), *range(-17_000, 17_000, 7), *range(32_760, 32_780), 2**63 - 1]


@pytest.mark.parametrize("bitmaps_fit", [True, False])
def test_row_numbering_avoids_full_shuffle_when_bitmaps_fit(
    spark, bitmaps_fit, monkeypatch
):
    if not bitmaps_fit:
        monkeypatch.setattr(ranks, "MAX_BITMAP_BYTES", 0)
    rows = [(batch, seq) for batch in (None, 1, 5) for seq in SEQS]
    df = make_df(spark, reversed(rows), "batch int, seq bigint")
    numbered_df = ranks.number_rows(df, "seq", "number", within="batch")
    assert (count_shuffled_rows(numbered_df) < 100) == bitmaps_fit
    actual = {row.number: (row.batch, row.seq) for row in numbered_df.collect()}
    assert actual == dict(enumerate(rows, start=1))


def test_duplicate_keys_get_unique_row_numbers(spark):
    numbered_df = ranks.number_rows(
        make_df(spark, [(4,), (9,), (4,)], "seq bigint"), "seq", "number"
    )
    assert sorted(map(tuple, numbered_df.collect())) == [(4, 1), (4, 2), (9, 3)]
