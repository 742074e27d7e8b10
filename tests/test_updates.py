"""Tests for persisted state in commits, deliveries and streams, including failure recovery."""

import itertools
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from gigatlas.plans.catalogue import JOBS
from gigatlas.settings import SPRING_2024
from gigatlas.sources import search_index, versioned
from gigatlas.sources.tables import read_table
from gigatlas.sources.versioned import VersionedTable
from gigatlas.streaming import arrivals, clean, matches, monitor
from tests.support import (
    assert_same_rows,
    make_clean_postings,
    column,
    make_df,
    make_input_table,
    collect_by_key,
    make_raw_postings,
    small_taxonomy,
)


def make_timestamp(day):
    return f"2024-03-{day:02d} 10:00:00+00:00"


@contextmanager
def stopping_at(table, error=RuntimeError):
    """Inject a failure on commit to `table` and assert that the enclosed job raises `error`."""
    original_commit = VersionedTable._commit

    def commit_or_fail(self, *args):
        if self._path.endswith(f"/{table}"):
            raise RuntimeError("stopped midway")
        return original_commit(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped midway"
    ):
        patch.setattr(VersionedTable, "_commit", commit_or_fail)
        yield


def test_commits_upsert_idempotently_and_compact_into_snapshots(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), keys=["key"], fold_every=2)

    expected = {}
    for step, updates in enumerate(
        [{"a": 0, None: 0}, {"b": 1}, {None: 2, "b": 2}, {}, {"a": 4}]
    ):
        open_table().upsert(
            make_df(spark, updates.items(), "key string, value int"), f"step_{step}"
        )
        open_table().upsert(
            make_df(spark, [("a", -1)], "key string, value int"), "step_0"
        )
        expected |= updates
        assert dict(map(tuple, open_table().read().collect())) == expected
    assert len(list(tmp_path.glob("*_snapshot_*"))) == 2
    keys_df = make_df(spark, [(None,), ("a",), ("a",), ("z",)], "key string")
    assert column(open_table().lookup(keys_df), "value", "value") == [2, 4]


def test_compacts_small_deltas_and_vacuums_only_superseded_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return VersionedTable(spark, str(tmp_path), keys=["id"], fold_every=2)

    (tmp_path / "notes.txt").write_text("not a commit")
    open_table().upsert(spark.range(100).selectExpr("id", "0 AS step"), "step-0")
    for step in range(1, 9):
        open_table().upsert(
            spark.range(step % 3, 3).selectExpr("id", f"{step} AS step"), f"step-{step}"
        )
        if step == 1:
            monkeypatch.setattr(versioned, "_written_by_this_run", set())
    assert column(open_table().read(), "step", "id") == [6, 7, 8] + [0] * 97
    assert all(open_table().has(f"step-{step}") for step in range(9))
    assert {file.parent.name[9:] for file in tmp_path.glob("*/*.parquet")} == {
        "snapshot_step-0",
        "delta_step-1",
        "bundle_before-step-7",
        "delta_step-7",
        "delta_step-8",
    }


def test_partial_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).upsert(spark.range(1), "first")
    (tmp_path / "00000001_delta_second").mkdir()
    # Simulate a corrupt file left by a killed task.
    (tmp_path / "00000001_delta_second" / "part-0.parquet").write_text("cut off")
    table = VersionedTable(spark, str(tmp_path))
    assert table.read().count() == 1
    table.upsert(spark.range(2), "second")
    assert table.read().count() == 3


DELIVERIES = [
    [
        {"seq": 1, "link": "a", "published_date": make_timestamp(1)},
        {"seq": 2, "link": "dropped", "title": None},
        {
            "seq": 3,
            "link": None,
            "country": "Belmark",
            "published_date": make_timestamp(12),
        },
    ],
    [
        {
            "seq": 1,
            "link": "a",
            "title": "Edited",
            "published_date": make_timestamp(2),
            "is_hourly": False,
        },
        {"seq": 2, "link": "dropped"},
        {"seq": 3, "link": None},
        {
            "seq": 4,
            "link": "b",
            "published_date": make_timestamp(2),
            "hourly_high": 90.0,
        },
    ],
    [
        {"seq": 5, "link": "a", "title": None},
        {"seq": 6, "link": "b", "published_date": make_timestamp(1)},
    ],
]


BATCHES = [
    [
        {
            "seq": 50,
            "link": "moved",
            "published_date": make_timestamp(9),
            "country": "Belmark",
        },
        {"seq": 51, "link": "withdrawn", "title": "Logo"},
        {"seq": 52, "link": None},
    ],
    [
        {"seq": 10, "link": "moved", "title": "Data analyst", "hourly_high": 100.0},
        {"seq": 11, "link": "withdrawn", "title": None, "country": ""},
        {
            "seq": 60,
            "link": None,
            "published_date": None,
            "hourly_low": None,
            "hourly_high": None,
        },
        {"seq": 61, "link": "new"},
    ],
]


def run_stream_with_restart(spark, tmp_path, start_query, last_table):
    """Process the first batch, fail before the second batch's final commit, then restart."""

    def run_stream():
        raw_df = arrivals.read_arrivals(spark, str(tmp_path / "arrivals"))
        start_query(raw_df, str(tmp_path)).awaitTermination()

    def write_batch(rows):
        make_raw_postings(spark, rows).write.parquet(
            str(tmp_path / "arrivals"), mode="append"
        )

    write_batch(BATCHES[0])
    run_stream()
    write_batch(BATCHES[1])
    with stopping_at(last_table, StreamingQueryException):
        run_stream()
    run_stream()


def test_late_record_with_lower_seq_replaces_or_deletes_posting(spark, tmp_path):
    def start_query(raw_df, base_dir):
        return clean.maintain_clean_table(
            raw_df, base_dir, small_taxonomy(spark), SPRING_2024
        )

    run_stream_with_restart(spark, tmp_path, start_query, "sightings")
    clean_df = clean.read_clean_postings(spark, str(tmp_path))
    assert column(clean_df, "seq") == [10, 52, 61]
    assert_same_rows(
        clean_df,
        make_clean_postings(spark, itertools.chain(*BATCHES)).select(*clean.COLUMNS),
    )


def test_daily_feed_drops_day_with_no_remaining_postings(spark, tmp_path):
    def start_query(raw_df, base_dir):
        return clean.maintain_daily_feed(
            raw_df, base_dir, small_taxonomy(spark), SPRING_2024
        )

    run_stream_with_restart(spark, tmp_path, start_query, "daily_feed")
    (row,) = clean.daily_feed(spark, str(tmp_path)).collect()
    assert (row.post_date.day, *row[1:]) == (1, 3, 100.0, 100.0, 30.0, None, 1, 2)


def test_monitor_deduplicates_links_across_batches(spark, tmp_path):
    run_stream_with_restart(spark, tmp_path, monitor.watch_collection, "hours")
    assert sorted(
        map(tuple, monitor.read_collection_monitor(spark, str(tmp_path)).collect())
    ) == [
        ("2024-03-01 10", 5, 3, 1, 1, 0),
        ("2024-03-09 10", 1, 1, 0, 0, 0),
        ("undated", 1, 0, 0, 0, 1),
    ]


def test_keeps_best_match_per_link_across_batches(spark, tmp_path):
    titles_df = make_df(
        spark, zip(["logo designer", "data analyst"] * 2), "title_lower string"
    )
    empty_stop_words = make_input_table(spark, "stop_words", [])
    vocabulary = search_index.store_vocabulary(
        titles_df, empty_stop_words, str(tmp_path), 100
    )
    requests = make_input_table(
        spark, "search_requests", [(1, "logo designer", 2), (2, "analyst", 5)]
    )

    def start_query(raw_df, base_dir):
        return matches.maintain_search_matches(
            raw_df, base_dir, requests, vocabulary, small_taxonomy(spark)
        )

    run_stream_with_restart(spark, tmp_path, start_query, "matches")
    results = collect_by_key(
        matches.read_search_matches(spark, str(tmp_path)), "request_id", "rank"
    )
    links = {key: row["link"] for key, row in results.items()}
    assert links == {(1, 1): "moved", (1, 2): "new", (2, 1): "moved"}


def test_long_running_stream_keeps_commit_directory_count_bounded(spark, tmp_path):
    postings = make_raw_postings(spark, [{"link": f"link-{n % 40}"} for n in range(50)])
    postings.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "arrivals"))
    raw_df = arrivals.read_arrivals(
        spark, str(tmp_path / "arrivals"), files_per_batch=1
    )
    query = monitor.watch_collection(raw_df, str(tmp_path))
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 49
    assert monitor.read_collection_monitor(spark, str(tmp_path)).first()[1:3] == (
        50,
        40,
    )
    # At most a snapshot, a bundle and 16 deltas, plus their compaction and the triggering delta.
    assert len(list(tmp_path.glob("links/*"))) <= 1 + 1 + 16 + 2
    assert len(list(tmp_path.glob("hours/*"))) == 2


# Streaming jobs that are independent of arrival order, mapped to the table each one replays.
STREAMS = {
    "stream_clean_postings": "postings",
    "stream_market_dynamics": "postings",
    "stream_collection_monitor": "postings",
    "stream_search_matches": "rescrapes",
    "stream_enrich_postings": "rescrapes",
}
