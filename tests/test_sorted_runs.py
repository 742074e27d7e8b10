"""Tests for clustering the jobs table without a shuffle."""

from gigatlas.operators import skipping
from gigatlas.sources import clean_table
from tests.support import column


def test_partition_is_sorted_in_runs_of_bounded_size(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    monkeypatch.setattr(skipping, "RUN_BYTES", 8 * 300)
    df = skipping.sort_in_runs(session.range(699, -1, -1, numPartitions=1), "id")
    assert [row.id for row in df.collect()] == [
        *range(400, 700),
        *range(100, 400),
        *range(100),
    ]
