"""Tests for deduplicating a table that is too large for a full shuffle."""

import pyarrow.parquet as pq
import pytest

from gigatlas.operators import cleaning, key_filters
from gigatlas.sources.exports import export_parquet
from gigatlas.sources.scratch import materialise
from tests.support import assert_same_rows, make_raw_postings, count_shuffled_rows

# Synthetic links: most are unique, some appear twice, and null is a heavily skewed key.
LINKS = [*(f"link-{n % 1_950}" for n in range(2_000)), *[None] * 300, "", ""]


@pytest.mark.parametrize(("words", "most_shuffled"), [(1 << 20, 120), (1, len(LINKS))])
def test_shuffles_only_candidate_duplicates(spark, words, most_shuffled, monkeypatch):
    overrides = ({"link": link, "seq": -n} for n, link in enumerate(LINKS))
    raw_df = materialise(make_raw_postings(spark, overrides), "raw")
    expected = cleaning.dedupe_and_parse_postings(raw_df)
    monkeypatch.setattr(cleaning, "MAX_SHUFFLED_ROWS", 0)
    monkeypatch.setattr(key_filters, "MAX_WORDS", words)
    actual = cleaning.dedupe_and_parse_postings(raw_df)
    assert 0 < count_shuffled_rows(actual) <= most_shuffled
    assert_same_rows(actual, expected)


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_path):
    df = spark.range(9)
    for stored_df in (materialise(df, "ids"), export_parquet(df, str(tmp_path))):
        footers = [pq.read_metadata(file) for file in stored_df.inputFiles()]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
