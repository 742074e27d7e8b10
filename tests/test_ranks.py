import numpy as np
import pytest
from pyspark.sql import functions as F

from gigatlas.functions.numbers import round_half_even, round_half_up, percent_change
from gigatlas.operators import ranks
from tests.support import column, make_df, collect_by_key


@pytest.mark.parametrize(
    "window_rows", [1_000_000, 300], ids=["one window", "cut into ranges"]
)
def test_grouped_quantiles_match_numpy_across_distributions(
    spark, window_rows, monkeypatch
):
    monkeypatch.setattr(ranks, "MAX_WINDOW_ROWS", window_rows)
    rng = np.random.default_rng(0)
    groups = {
        "continuous": rng.lognormal(4, 2, 2_000),
        "tied": rng.integers(1, 4, 1_001).astype(float),
        "signed": rng.normal(0, 50, 500),
        "constant": np.full(7, 19.99),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts = ranks.histogram(
        make_df(spark, rows, "name string, x double"), ["name"], "x"
    )
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    agg_exprs = [
        *(ranks.quantile("x", q) for q in probabilities),
        ranks.weighted_mean("x"),
        ranks.weighted_std("x"),
    ]
    totals = ranks.running_totals(counts, ["name"], "x")
    actual = collect_by_key(
        totals.groupBy("name").agg(F.array(*agg_exprs).alias("figures")), "name"
    )
    for name, values in groups.items():
        expected = [
            *np.quantile(values, probabilities),
            values.mean(),
            values.std(ddof=1),
        ]
        assert actual[name]["figures"] == pytest.approx(expected, rel=1e-10)


def test_row_numbers_are_consecutive_for_sparse_keys(spark):
    keys = [-(2**63), -1, *range(16_380, 16_390), 2**38, 2**38 + 2**14, 2**63 - 1]
    df = make_df(spark, zip(reversed(keys)), "seq bigint")
    assert column(ranks.number_rows(df, "seq", "id"), "id") == list(
        range(1, len(keys) + 1)
    )


def test_rounding_ties_are_unaffected_by_floating_point_error(spark):
    pct_change = percent_change(F.lit(16.75), F.lit(20.0))
    midpoint = (F.lit(19.99) + F.lit(20.0)) / 2
    rounded_cols = [
        round_half_up(pct_change, 1),
        round_half_even(pct_change, 1),
        round_half_up(midpoint, 2),
        round_half_even(F.lit(0.125), 2),
    ]
    assert list(spark.range(1).select(*rounded_cols).first()) == [
        -16.3,
        -16.2,
        20.0,
        0.12,
    ]


@pytest.fixture(scope="module")
def strata(spark):
    kind_expr = (
        "CASE WHEN id < 3 THEN 'tiny' WHEN id < 253 THEN NULL ELSE 'huge' END AS kind"
    )
    return spark.range(10_000).selectExpr("id AS seq", kind_expr)
