"""Tests for query plan scalability, which results on small datasets cannot verify."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gigatlas.operators import categories, cleaning, geography, lookups
from gigatlas.operators.skipping import PAGE_ROWS
from gigatlas.plans import market, preparation
from gigatlas.sources import scratch
from gigatlas.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    make_clean_postings,
    make_df,
    iter_plan_paths,
    count_scanned_rows,
)


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_links_are_partially_deduplicated_before_shuffle(spark, small_data_dir, capsys):
    plan = get_explain_output(
        preparation.usable_postings(spark, small_data_dir), capsys
    )
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_report_prunes_unused_columns_and_udfs(spark, small_data_dir, capsys):
    plan = get_explain_output(market.seasonality(spark, small_data_dir), capsys)
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<seq:bigint,title:string,link:string,published_date:string>"
    ]
    assert "Python" not in plan


def test_title_cleaning_and_classification_use_single_python_eval(
    spark, small_data_dir, capsys
):
    plan = get_explain_output(market.category_mix(spark, small_data_dir), capsys)
    assert re.findall(r"\) (\w+EvalPython)", plan) == ["ArrowEvalPython"]


@pytest.fixture
def shuffling(spark):
    """A session with auto-broadcast and AQE disabled, so shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def test_salted_join_reduces_skew_and_matches_plain_join(shuffling, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
    skewed_df = shuffling.range(4_000).selectExpr(
        "id AS seq", "if(id < 3000, 0, nullif(id % 90, 1)) AS key"
    )
    lookup_df = shuffling.range(120).selectExpr("id % 60 AS key", "id AS partner")
    joined_df = lookups.salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    row_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(row_counts) < 0.4 * sum(row_counts)


@pytest.mark.parametrize(("limit", "shuffled"), [(10, False), (9, True)])
def test_lookup_is_broadcast_only_within_row_limit(
    shuffling, limit, shuffled, monkeypatch, capsys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", limit)
    postings = shuffling.range(50).selectExpr(
        "id AS seq", "string(least(id, 10)) AS country"
    )
    bucketed_df = cleaning.bucket_rare_countries(postings, 2)
    assert ("SortMergeJoin" in get_explain_output(bucketed_df, capsys)) == shuffled
    assert bucketed_df.filter("country_grouped = '10'").count() == 40


def create_links_table(session, path):
    """Create a table with 60,000 links plus a null link, written in two commits."""
    table = VersionedTable(session, str(path), ["link"], bucket_by=["link"])
    for step, (start, end) in enumerate([(0, 50_000), (40_000, 60_001)]):
        df = session.range(start, end).selectExpr(
            "'link-' || nullif(id, 7) AS link", "id"
        )
        table.upsert(df.withColumn("step", F.lit(step)), f"step-{step}")
    return VersionedTable(session, str(path), ["link"], bucket_by=["link"])


def test_lookup_does_not_shuffle_bucketed_table(shuffling, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    table = create_links_table(shuffling, tmp_path / "the site's links")
    shuffling.conf.set("spark.sql.shuffle.partitions", 7)
    ids = [*range(0, 70_000, 7), *[14] * 5_000]
    batch_df = make_df(
        shuffling, [(None if n == 7 else f"link-{n}",) for n in ids], "link string"
    )
    for adaptive in (False, True):
        shuffling.conf.set("spark.sql.adaptive.enabled", adaptive)
        matched_df = table.lookup(batch_df)
        paths = [
            " ".join(node.nodeName() for node in path)
            for path in iter_plan_paths(matched_df)
        ]
        pre_join_paths = [
            path.partition("Join")[0] for path in paths if "Scan parquet" in path
        ]
        assert len(pre_join_paths) == 2 and not any(
            "Exchange" in path for path in pre_join_paths
        )
    assert {row.id: row.step for row in matched_df.collect()} == {
        n: int(n >= 40_000) for n in ids if n <= 60_000
    }
    assert table.read().count() == 60_001
    assert not shuffling.catalog.listTables(pattern="gigatlas_*")


def test_small_batch_lookup_uses_data_skipping(spark, tmp_path):
    table = create_links_table(spark, tmp_path / "links")
    new_links = [(f"new-{n}",) for n in range(40)]
    matched_df = table.lookup(make_df(spark, [("link-5",), *new_links], "link string"))
    assert count_scanned_rows(matched_df) <= 50_000 / 4 + PAGE_ROWS
    assert [row.id for row in matched_df.collect()] == [5]
    assert (
        count_scanned_rows(table.lookup(make_df(spark, new_links, "link string"))) == 0
    )


def test_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10_000)
    assert lookups.can_broadcast(
        spark.range(10).selectExpr("id", "string(NULL) AS link")
    )
    for expression in ("repeat('x', 1000)", "array_repeat('word', 250)"):
        assert not lookups.can_broadcast(
            spark.range(10).selectExpr("id", f"{expression} AS long")
        )


@pytest.mark.parametrize(
    "report",
    [
        geography.market_concentration,
        geography.concentration_index,
        partial(geography.country_rates, min_rows=1),
        partial(categories.pay_by_category_country, min_rows=1),
    ],
)
def test_country_ranking_avoids_single_partition_window(spark, report, capsys):
    report(
        make_clean_postings(spark, [{"country": f"Country {n}"} for n in range(50)])
    ).explain()
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*SinglePartition", capsys.readouterr().out
    )


def test_cluster_requires_shared_directory_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(cluster_session)
    cluster_session.conf[scratch.CHECKPOINT_SETTING] = "hdfs:///shared"
    assert scratch.shared_folder(cluster_session) == "hdfs:///shared"


def test_scratch_tables_use_shared_directory_and_cleanup_preserves_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "_run_folders", {})
    (tmp_path / "gigatlas-of-another-run").mkdir()
    scratch.materialise(spark.range(1), "test")
    assert len(list(tmp_path.iterdir())) == 2
    scratch.clear(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["gigatlas-of-another-run"]
