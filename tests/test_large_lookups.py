"""Tests for joins with lookup tables that are too large to broadcast."""

from gigatlas.operators import lookups
from tests.support import assert_same_rows, count_shuffled_rows


def test_inner_join_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    df = session.range(20_000).selectExpr(
        "id AS seq", "int(nullif(id % 5000, 1)) AS key"
    )
    lookup_df = session.range(100).selectExpr(
        "nullif(id % 50, 2) AS key", "id AS partner"
    )
    joined_df = lookups.join_materialised(df, lookup_df, ["key"])
    assert count_shuffled_rows(joined_df) < 400
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
