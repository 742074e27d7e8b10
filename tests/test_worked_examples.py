"""Tests for reports on a small synthetic dataset, with hand-calculated expected values.

The rows are chosen so that metrics hit rounding ties and counts fall exactly on their thresholds.
"""

from datetime import date

import pytest

from gigatlas.operators import categories, geography
from tests.support import make_clean_postings, make_input_table

OTHER_CATEGORY = "Other / Uncategorised"
FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
OUTAGE = date(2024, 2, 15)


def make_postings(n_rows, title, day, country="Arland", rate=None, budget=None):
    posting = {
        "title": title,
        "published_date": f"{day} 10:00:00+00:00",
        "country": country,
    }
    pay = {
        "is_hourly": budget is None,
        "hourly_low": rate,
        "hourly_high": rate,
        "budget": budget,
    }
    return [posting | pay] * n_rows


@pytest.fixture(scope="module")
def postings(spark):
    """160 postings: 16 in Design, 5 in Data and 139 unclassified."""
    return make_clean_postings(
        spark,
        [
            *make_postings(1, "Logo", FRIDAY, rate=20.0),
            *make_postings(1, "Art", FRIDAY, rate=20.25),
            *make_postings(3, "Art", SATURDAY, budget=100.125),
            *make_postings(11, "Art", SATURDAY),
            *make_postings(4, "Data analyst", FRIDAY, "Belmark", rate=50.0),
            *make_postings(1, "Data analyst tutor", FRIDAY, "Belmark", rate=100.0),
            *make_postings(138, "Tutor", FRIDAY, None),
            *make_postings(1, "Tutor", OUTAGE, None),
        ],
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_category_summary_rounds_half_up(postings):
    assert collect_sorted_rows(categories.summarise_categories(postings)) == [
        ("Data", 5, 3.13, 100.0, 5, 0, 60.0, 100.0),
        ("Design", 16, 10.0, 6.3, 13, 3, 20.13, 31.3),
        (OTHER_CATEGORY, 139, 86.88, 0.0, 139, 0, None, 0.0),
    ]


def test_category_pay_and_crosstab_round_half_to_even(postings):
    assert collect_sorted_rows(categories.category_pay(postings)) == [
        ("Data", 5, 100.0, 50.0, None),
        ("Design", 16, 6.2, 20.125, 100.125),
        (OTHER_CATEGORY, 139, 0.0, None, None),
    ]
    assert collect_sorted_rows(categories.category_tier_crosstab(postings)) == [
        ("Data", 5, 0, 0, 100.0),
        ("Design", 1, 15, 0, 6.2),
        (OTHER_CATEGORY, 0, 0, 139, 0.0),
    ]


def test_best_paying_roles_applies_inclusive_min_rows_and_rounds_half_up(postings):
    expected = [("Data", 5, 50.0, 1), ("Design", 2, 20.13, 2)]
    assert (
        collect_sorted_rows(categories.best_paying_roles(postings, min_rows=2))
        == expected
    )
    assert (
        collect_sorted_rows(categories.best_paying_roles(postings, min_rows=3))
        == expected[:1]
    )


def test_category_mix_excludes_unreliable_days_and_rollup_includes_them(postings):
    assert collect_sorted_rows(categories.category_mix(postings, n=2)) == [
        (1, OTHER_CATEGORY, 138, 13_800 / 159),
        (2, "Design", 16, 1_600 / 159),
    ]
    rollup = collect_sorted_rows(categories.category_tier_rollup(postings))
    assert len(rollup) == 1 + 3 + 3 + 4
    assert {
        ("total", "*", "*", 160, 100.0),
        ("tier", "*", "specific", 6, 3.75),
        ("category", "Design", "*", 16, 10.0),
        ("category_tier", "Design", "fallback", 15, 9.375),
    } < set(rollup)


def test_country_codes_require_exact_match_and_rates_round_half_to_even(
    spark, postings
):
    codes_df = make_input_table(
        spark, "country_codes", [("Arland", "ARL"), ("belmark", "BEL")]
    )
    assert collect_sorted_rows(
        geography.country_rate_codes(geography.country_rates(postings, 2), codes_df)
    ) == [
        ("Arland", "ARL", True, 2, 20.12, 20.06, 20.19),
        ("Belmark", None, False, 5, 50.0, 50.0, 50.0),
    ]
    assert geography.country_rates(postings, 3).count() == 1
