"""Tests for shuffles and intermediate writes in deliveries and streams, using synthetic postings."""

import pytest
from gigatlas.settings import SPRING_2024
from gigatlas.sources.buckets import BucketLayout
from gigatlas.streaming import arrivals, clean
from tests.support import column, iter_plan_paths, make_raw_postings, small_taxonomy


@pytest.fixture
def sent_to_buckets(monkeypatch):
    """Record the columns shuffled by any bucketed write."""
    shuffled_columns = set()
    original_write = BucketLayout.write

    def write_spy(self, df, path):
        for node, *_ in iter_plan_paths(self.arrange(df)):
            if node.nodeName() == "Exchange":
                shuffled_columns.update(node.schema().fieldNames())
        original_write(self, df, path)

    monkeypatch.setattr(BucketLayout, "write", write_spy)
    return shuffled_columns


def test_daily_feed_drops_title_before_bucketing(spark, tmp_path, monkeypatch):
    bucketed_columns = set()
    original_arrange = BucketLayout.arrange
    monkeypatch.setattr(
        BucketLayout,
        "arrange",
        lambda self, df: bucketed_columns.update(df.columns)
        or original_arrange(self, df),
    )
    raw_df = make_raw_postings(spark, [{"link": f"link-{n % 7}"} for n in range(20)])
    stream_df = arrivals.replay_as_stream(raw_df, f"{tmp_path}/arrivals", batches=2)
    clean.maintain_daily_feed(
        stream_df, str(tmp_path), small_taxonomy(spark), SPRING_2024
    ).awaitTermination()
    assert column(clean.daily_feed(spark, str(tmp_path)), "postings", "post_date") == [
        7
    ]
    assert "category" in bucketed_columns and "title" not in bucketed_columns
