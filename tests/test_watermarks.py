"""Tests for boundary conditions and failure recovery in watermarked and enriched streams."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gigatlas import Settings
from gigatlas.operators import lookups
from gigatlas.settings import RARE_COUNTRY, SPRING_2024
from gigatlas.streaming import arrivals, enrichment, periods, recent
from tests.support import (
    make_clean_postings,
    collect_by_key,
    make_raw_postings,
    collect_records,
    small_taxonomy,
)


def make_case(status, link, day, time="00:00:00", **overrides):
    return status, {
        "link": link,
        "published_date": f"2024-03-{day:02d} {time}+00:00",
        **overrides,
    }


# Synthetic deliveries with each row's expected status. The watermarks are March 2nd, 4th and 4th.
DELIVERIES = {
    None: [
        make_case("unsound", "a", 30, title=None),
        make_case("kept", "a", 2),
        make_case("repeat", "a", 1),
        make_case("kept", "b", 2, "00:00:01", is_hourly=False, budget=100.0),
        make_case("repeat", "b", 4),
        make_case("kept", "ancient", 1, published_date="1969-12-31 23:59:59+00:00"),
        make_case("unsound", "", 2),
        make_case("unsound", None, 2),
        make_case("unsound", "undated", 2, published_date="soon"),
    ],
    1: [
        make_case("late", "c", 2),
        make_case("kept", "c", 2, "00:00:01", hourly_high=80.0, country="Belmark"),
        make_case("kept", "ancient", 3, "23:59:59"),
        make_case("repeat", "a", 6),
    ],
    2: [make_case("unsound", "d", 20, title=None)],
    10: [
        make_case("kept", "a", 5),
        make_case("repeat", "b", 5),
        make_case("late", "e", 4),
        make_case("kept", "f", 10),
    ],
}


@pytest.fixture
def session(spark):
    """A session with a single state partition."""
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", 1)
    return single_partition_session


def write_and_read_deliveries(session, base_dir, *batch_numbers):
    for batch_no in batch_numbers:
        df = make_raw_postings(
            session, [record for _, record in DELIVERIES[batch_no]]
        ).coalesce(1)
        batch_df = df.orderBy(F.desc("seq")).withColumn(
            "batch_no", F.lit(batch_no).cast("int")
        )
        batch_df.write.parquet(f"{base_dir}/arrivals/delivery-{batch_no}")
    return arrivals.read_deliveries(session, f"{base_dir}/arrivals")


def run_until_nth_call(run_stream, target, func_name, fail_on_call):
    """Run a stream, inject a failure on the nth call to a function, and assert that it fails."""
    original = getattr(target, func_name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == fail_on_call:
            raise RuntimeError("stopped midway")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, func_name, call_or_fail)
        with pytest.raises(StreamingQueryException, match="stopped midway"):
            run_stream()


def read_state_keys(session, query_dir, operator_id=0):
    reader = session.read.format("statestore").option("operatorId", operator_id)
    return reader.load(f"{query_dir}/checkpoint").select("key.*")


def test_deduplication_state_expires_after_horizon_across_restarts(session, tmp_path):
    base_dir = str(tmp_path)

    def run_stream(*batch_numbers, horizon=recent.DEFAULT_HORIZON):
        raw_df = write_and_read_deliveries(session, base_dir, *batch_numbers)
        recent.deduplicate_within_watermark(
            raw_df, base_dir, horizon
        ).awaitTermination()

    def read_state_links():
        return {
            link for (link,) in read_state_keys(session, f"{base_dir}/links").collect()
        } - {None}

    assert recent.read_accepted_rows(session, base_dir).isEmpty()
    run_until_nth_call(lambda: run_stream(None, 1), recent, "export_parquet", 6)
    assert read_state_links() == {"a", "b"}
    run_until_nth_call(run_stream, arrivals, "append_to", 1)
    run_stream(2, 10)
    assert read_state_links() == {"f"}

    input_df = arrivals.read_stored_rows(session, f"{base_dir}/arrivals")
    outcomes = collect_by_key(
        recent.row_outcomes(input_df, base_dir), "batch_no", "seq"
    )
    assert {key: row["status"] for key, row in outcomes.items()} == {
        (batch_no, seq): status
        for batch_no, cases in DELIVERIES.items()
        for seq, (status, _) in enumerate(cases, start=1)
    }
    for output_df in (
        recent.read_accepted_rows(session, base_dir),
        recent.read_quarantined_rows(session, base_dir),
    ):
        assert output_df.select(*input_df.columns).exceptAll(input_df).isEmpty()

    make_raw_postings(session, [{}]).write.parquet(f"{base_dir}/arrivals/another")
    with pytest.raises(
        StreamingQueryException, match="has a horizon of 172800 seconds"
    ):
        run_stream(horizon=timedelta(hours=1))


def test_historical_rows_are_accepted_but_bypass_state_store(
    session, tmp_path, monkeypatch
):
    base_dir = str(tmp_path)
    queries = []
    append_to = arrivals.append_to
    monkeypatch.setattr(
        arrivals,
        "append_to",
        lambda *args: queries.append(append_to(*args)) or queries[-1],
    )
    history = [make_case("kept", f"day-{day}", day)[1] for day in range(1, 21)]
    make_raw_postings(session, history).write.parquet(f"{base_dir}/arrivals/history")
    raw_df = arrivals.read_deliveries(session, f"{base_dir}/arrivals")
    recent.deduplicate_within_watermark(raw_df, base_dir).awaitTermination()

    assert recent.read_accepted_rows(session, base_dir).count() == 20
    state_links = {
        link for (link,) in read_state_keys(session, f"{base_dir}/links").collect()
    } - {None}
    assert state_links == {f"day-{day}" for day in range(17, 21)}
    n_updates = sum(
        batch.stateOperators[0].numRowsUpdated for batch in queries[0].recentProgress
    )
    assert n_updates <= len(state_links) + 2


def test_period_is_published_exactly_once_when_watermark_reaches_its_end(
    spark, session, tmp_path
):
    base_dir = str(tmp_path)

    def run_stream(*batch_numbers):
        raw_df = write_and_read_deliveries(session, base_dir, *batch_numbers)
        query = periods.publish_closed_periods(
            raw_df, base_dir, small_taxonomy(spark), Settings()
        )
        query.awaitTermination()

    run_until_nth_call(lambda: run_stream(None, 1), periods, "_figures", 2)
    initial_rows = collect_records(periods.closed_periods(session, base_dir))
    run_stream(10)
    published = collect_by_key(periods.closed_periods(session, base_dir), "period")
    assert len(initial_rows) == 2 and all(
        published[row["period"]] == row for row in initial_rows
    )
    columns = ("closed_by", "postings", "median_hourly", "median_budget", "n_countries")
    assert {
        period: tuple(map(row.get, columns)) for period, row in published.items()
    } == {
        "1969-12-31": (None, 1, 30.0, None, 1),
        "1969-12-29/1970-01-04": (None, 1, 30.0, None, 1),
        "2024-03-02": (1, 3, 40.0, 100.0, 2),
        "2024-03-03": (1, 1, 30.0, None, 1),
        "2024-02-26/2024-03-03": (1, 4, 30.0, 100.0, 2),
        "2024-03-05": (10, 1, 30.0, None, 1),
    }
    open_days = [
        {
            post_date.day
            for (post_date,) in keys_df.filter("ts_reliable")
            .select("post_date")
            .collect()
        }
        for keys_df in (
            read_state_keys(session, f"{base_dir}/open_periods", operator_id)
            for operator_id in (0, 1)
        )
    ]
    assert sorted(open_days, key=len) == [{10}, {5, 10}]


@pytest.mark.parametrize("broadcast_rows", [1_000, 0], ids=["broadcast", "shuffle"])
def test_country_needs_at_least_200_reference_postings_for_own_group(
    spark, tmp_path, broadcast_rows, monkeypatch
):
    base_dir = str(tmp_path)
    landing_dir = str(tmp_path / "arrivals")
    reference_rows = [{}] * 200 + [{"country": "Belmark", "hourly_high": 80.0}] * 199

    def run_stream(rows):
        make_raw_postings(spark, rows).write.parquet(landing_dir, mode="append")
        raw_df = arrivals.read_arrivals(spark, landing_dir)
        enrichment.enrich_postings(raw_df, base_dir, SPRING_2024).awaitTermination()

    with pytest.raises(FileNotFoundError):
        run_stream(
            [
                {"country": " Arland ", "hourly_low": 80.0},
                {"country": "Belmark"},
                {"title": None},
            ]
        )
    enrichment.store_reference_stats(
        make_clean_postings(spark, reference_rows), base_dir, SPRING_2024
    )
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    run_stream(
        [{"seq": 4, "country": "Newland", "link": "link-1", "hourly_high": 999.0}]
    )
    run_stream(
        [
            {"seq": 5, "is_hourly": False, "budget": 100.0},
            {"seq": 6, "country": "Belmark"},
        ]
    )

    enriched_df = enrichment.read_enriched_postings(spark, base_dir).drop(
        "link", "pay_type", "pay_value"
    )
    assert sorted(map(tuple, enriched_df.collect())) == [
        (1, "Arland", 200, "Arland", 30.0, 2.0),
        (2, "Belmark", 199, RARE_COUNTRY, 50.0, 0.6),
        (4, "Newland", 0, RARE_COUNTRY, 50.0, None),
        (5, "Arland", 200, "Arland", None, None),
        (6, "Belmark", 199, RARE_COUNTRY, 50.0, 0.6),
    ]
