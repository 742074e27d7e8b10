"""Tests for report edge cases that are rare in the large tables: ties, gaps and missing groups."""

import pytest

from gigatlas.operators import (
    categories,
    collection_window,
    geography,
    pay,
)
from tests.support import (
    make_clean_postings,
    column,
    make_input_table,
    collect_by_key,
    collect_records,
)


def make_postings_at(day, n=1, hour=10, **overrides):
    return [
        {"published_date": f"2024-03-{day:02d} {hour:02d}:30:00+00:00", **overrides}
    ] * n


def make_hourly_postings(country, *rates):
    return [
        {"country": country, "hourly_low": rate, "hourly_high": rate} for rate in rates
    ]


@pytest.fixture(scope="module")
def offers(spark):
    return make_clean_postings(
        spark,
        [
            *make_hourly_postings("b", 16.5, 17.0),
            *make_hourly_postings("Z", 16.75, 16.75),
            *make_hourly_postings("Small", 20.0),
            *make_hourly_postings(None, 50.0, 60.0, 70.0, 80.0),
        ],
    )


def test_global_medians_differ_in_handling_of_unknown_country(offers):
    ranked = collect_records(geography.top_countries(offers, 2))
    assert [(row["country"], row["rate_rank"]) for row in ranked] == [
        ("Z", 1),
        ("b", 1),
    ]
    assert {(row["global_median"], row["vs_global_pct"]) for row in ranked} == {
        (20.0, -16.3)
    }
    assert column(geography.country_rates(offers, 2), "vs_global_pct", "country") == [
        0,
        0,
    ]


def test_tied_countries_sort_by_code_point_and_share_running_total(offers):
    (top_row,) = geography.market_concentration(offers, n=1).collect()
    assert tuple(top_row) == (1, "Z", 2, 40.0, 80.0)
    index = collect_by_key(geography.concentration_index(offers), "population")[
        "hourly"
    ]
    assert (index["n_countries"], index["top_country"], index["hhi"]) == (3, "Z", 0.36)
    pay_df = categories.pay_by_category_country(offers, countries=1, min_rows=1)
    assert [row.country for row in pay_df.collect()] == ["Z"]


def test_undefined_segment_is_zero_and_duplicate_category_counts_once(spark, offers):
    segments = make_input_table(
        spark, "category_segments", [("creative", ["Design", None, "Design"])]
    )
    summary = geography.remote_landscape(offers, segments, 2).first()
    assert (summary.creative_pct, summary.technical_pct) == (100, 0)
    assert (summary.highest_country, summary.lowest_country) == ("Unknown", "Z")


def test_histogram_widens_range_for_single_distinct_value(spark):
    bins = collect_by_key(
        pay.pay_histogram(
            make_clean_postings(spark, make_hourly_postings("A", 200.0, 160.0)), 4
        ),
        "bin_no",
    )
    assert [bins[bin_no]["postings"] for bin_no in (1, 2, 3, 4)] == [0, 0, 2, 0]
    assert (bins[1]["bin_low"], bins[4]["bin_high"]) == (149.5, 150.5)


@pytest.fixture(scope="module")
def weekends(spark):
    """Saturday-only postings, with a gap in the week of March 16 and a spike on March 30."""
    rows = [
        *make_postings_at(2, hour=22),
        *make_postings_at(9, hour=3),
        *make_postings_at(23),
        *make_postings_at(30, 9, title="Art"),
    ]
    return make_clean_postings(spark, rows)


@pytest.mark.parametrize(("last_hour", "last_day"), [(23, "reliable"), (22, "partial")])
def test_classifies_collection_days_at_threshold_boundaries(spark, last_hour, last_day):
    # The typical count is 40, so 4 postings make a day active. Mondays have a baseline of 40.
    daily_counts = {
        1: 3,
        2: 4,
        4: 40,
        11: 20,
        18: 40,
        5: 40,
        12: 19,
        19: 40,
        13: 3,
        22: 3,
    }
    rows = [
        row for day, n in daily_counts.items() for row in make_postings_at(day, n)
    ] + make_postings_at(21, 9, last_hour)
    classified_days = collect_records(
        collection_window.classify_collection_days(make_clean_postings(spark, rows))
    )
    assert {
        row["post_date"].day: (row["baseline"], row["status"])
        for row in classified_days
    } == {
        1: (None, "backfill"),
        2: (4, "reliable"),
        **dict.fromkeys((4, 5, 11, 18, 19), (40, "reliable")),
        12: (40, "outage"),
        13: (None, "outage"),
        21: (9, last_day),
        22: (None, "partial"),
    }
