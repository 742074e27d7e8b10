from datetime import date, datetime

import pytest

from gigatlas import schemas
from gigatlas.operators import cleaning
from gigatlas.settings import Settings
from tests.support import make_clean_postings, column, collect_by_key, make_raw_postings

NAN, INFINITY = float("nan"), float("inf")


def test_dedupe_keeps_lowest_seq_per_link_even_if_unusable(spark):
    overrides = [
        {"seq": 9, "link": "a"},
        {"seq": 2, "link": "a", "title": None, "budget": NAN},
        {"seq": 7, "link": None},
        {"seq": 5, "link": None},
        {"seq": 4, "link": ""},
        {"seq": 3, "link": "A"},
    ]
    deduped = collect_by_key(
        cleaning.dedupe_postings_with_counts(make_raw_postings(spark, overrides)), "seq"
    )
    assert {seq: row["copies"] for seq, row in deduped.items()} == {
        2: 2,
        3: 1,
        4: 1,
        5: 2,
    }
    assert deduped[2]["budget"] is None
    assert column(make_clean_postings(spark, overrides), "seq") == [3, 4, 5]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    cases = {
        "2024-03-01 00:30:00+05:30": datetime(2024, 2, 29, 19),
        "2024-03-01 10:00:00-18:00": datetime(2024, 3, 2, 4),
        "2024-03-01 10:00:00+18:01": None,
        "2023-02-29 10:00:00+00:00": None,
        "2024-03-01 24:00:00+00:00": None,
        "2024-03-01 23:59:60+00:00": None,
        "2024-03-01T10:00:00+00:00": None,
        "2024-03-01 10:00:00Z": None,
        "2024-03-01 10:00:00": None,
        " 2024-03-01 10:00:00+00:00": None,
        "2024-03-01 10:00:00+00:00\n": None,
        "now": None,
        None: None,
    }
    parsed_df = cleaning.parse_timestamps(
        make_raw_postings(spark, ({"published_date": t} for t in cases))
    )
    assert column(parsed_df, "published_at") == list(cases.values())


def test_calendar_columns_and_reliability_flags_use_utc(spark):
    timestamps = [
        "2024-02-13 00:30:00+01:00",
        "2024-02-14 23:00:00-03:00",
        "2024-03-24 12:00:00+00:00",
        "2024-03-31 23:59:59+00:00",
        "1969-12-31 23:30:00+00:00",
    ]
    df = make_clean_postings(
        spark, ({"published_date": timestamp} for timestamp in timestamps)
    )
    assert column(df, "in_collection_window") == [False, True, True, True, False]
    assert column(df, "is_outage_day") == [False, True, False, False, False]
    assert column(df, "is_partial_day") == [False, False, True, False, False]
    assert column(df, "ts_reliable") == [False, False, False, True, False]
    assert column(df, "post_hour") == [23, 2, 12, 23, 23]
    assert column(df, "post_date")[4] == date(1969, 12, 31)
    sunday = collect_by_key(df, "seq")[4]
    assert (sunday["post_week"], sunday["post_month"]) == (
        "2024-03-25/2024-03-31",
        "2024-03",
    )
    assert (sunday["post_dow"], sunday["post_dow_num"], sunday["is_weekend"]) == (
        "Sunday",
        6,
        True,
    )


def test_all_days_are_reliable_without_collection_calendar(spark):
    df = make_clean_postings(spark, [{"published_date": "2024-02-15 10:00:00+00:00"}])
    assert column(cleaning.reliability_flags(df, Settings()), "ts_reliable") == [True]


def test_pay_outliers_are_flagged_but_not_modified(spark):
    cases = {
        (True, 3.0, 3.0, None): (3.0, True),
        (True, None, 250.0, None): (250.0, True),
        (True, 999.0, 999.0, None): (999.0, False),
        (None, 40.0, 20.0, 1e6): (30.0, True),
        (True, NAN, None, 500.0): (None, False),
        (True, -INFINITY, INFINITY, None): (None, False),
        (False, 999.0, None, 5.0): (5.0, True),
        (False, None, None, 50_000.01): (50_000.01, False),
        (False, 20.0, 40.0, NAN): (None, False),
    }
    df = make_clean_postings(
        spark, (dict(zip(("is_hourly", *schemas.PAY_FIELDS), case)) for case in cases)
    )
    actual = zip(column(df, "pay_value"), column(df, "pay_analysable"))
    assert list(actual) == list(cases.values())
    null_is_hourly_row = collect_by_key(df, "seq")[4]
    assert null_is_hourly_row["pay_type"] == "hourly"
    assert null_is_hourly_row["hourly_band_width"] == -20.0
    assert null_is_hourly_row["budget_extreme"]


def test_rare_countries_are_bucketed_after_name_normalization(spark):
    countries = ["S&eacute;l", " Se\u0301l", "Sél", "sél", None, " "]
    df = cleaning.bucket_rare_countries(
        make_clean_postings(spark, ({"country": c} for c in countries)), 3
    )
    assert column(df, "country") == ["Sél"] * 3 + ["sél", "Unknown", "Unknown"]
    assert column(df, "country_grouped") == ["Sél"] * 3 + ["Other (small volume)"] * 3


def test_schema_error_reports_missing_column(spark):
    with pytest.raises(schemas.SchemaError, match="budget"):
        schemas.conform_to_schema(
            make_raw_postings(spark, []).drop("budget"),
            schemas.INPUT_TABLES["postings"],
            "raw",
        )


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="horizon"):
        Settings(horizon=0)
    with pytest.raises(ValueError, match="pay range"):
        Settings(budget_range=(0, 10))
