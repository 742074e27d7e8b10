"""One random forest per series, all fitted in one job.

MLlib would run several jobs for each of hundreds of series. A series' training rows are a few dozen
days, so its trees are grown inside the task that holds it: to full depth, and with every distinct
value of every feature tried as a split.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gigatlas.operators.forecasting import to_predictions
from gigatlas.operators.forest import MIN_LEAF_ROWS, TREES
from gigatlas.operators.series import FEATURES, LAGS, SERIES_KEYS, WEEK

_RESULT_SCHEMA = """
    series_level string, category string, country string, last_date date, history array<double>,
    tested array<struct<post_date date, postings bigint, guess double>>
"""


class _TreeLevel(NamedTuple):
    """The nodes of all trees at one depth. ``left`` is a node's first child, or -1 in a leaf."""

    mean: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray


def _find_best_splits(
    node: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    random: np.random.Generator,
) -> _TreeLevel:
    """For rows that lie in numbered nodes, the split of each node that lowers its error most."""
    sizes = np.bincount(node)
    weights = np.bincount(node, weight)
    mean = np.bincount(node, weight * y) / weights
    starts = sizes.cumsum() - sizes
    order = np.lexsort((x, np.broadcast_to(node[:, None], x.shape)), axis=0)
    at = np.sort(node)
    values = np.take_along_axis(x, order, axis=0)
    following = np.roll(values, -1, axis=0)

    n_left = np.arange(1, len(at) + 1) - starts[at]
    has_room = np.minimum(n_left, sizes[at] - n_left) >= MIN_LEAF_ROWS
    right_weight = weights.cumsum()[at, None] - weight[order].cumsum(axis=0)
    excess = (weight * (y - mean[node]))[order].cumsum(axis=0)
    gain = excess**2 / np.maximum((weights[at, None] - right_weight) * right_weight, 1)
    # Equally good splits are common among so few days, and a trace of noise picks one at random.
    gain *= (
        has_room[:, None] * (values < following) * random.uniform(1, 1 + 1e-9, x.shape)
    )

    cut = np.lexsort((-gain.max(axis=1), at))[starts]
    feature = gain[cut].argmax(axis=1)
    splits = gain[cut, feature] > 1e-9
    threshold = (values[cut, feature] + following[cut, feature]) / 2
    return _TreeLevel(
        mean, feature, threshold, np.where(splits, 2 * splits.cumsum() - 2, -1)
    )


def fit_forest(x: np.ndarray, y: np.ndarray, seed: int) -> list[_TreeLevel]:
    """Grow all trees together, a level at a time, each on its own bootstrap sample of the rows."""
    random = np.random.default_rng(seed)
    draws = random.multinomial(len(y), np.full(len(y), 1 / len(y)), TREES)
    # Values that differ only by the noise of binary arithmetic must not be split apart.
    x, (node, row), levels = x.round(9), np.nonzero(draws), []
    weight = draws[node, row]
    while len(row):
        levels.append(level := _find_best_splits(node, x[row], y[row], weight, random))
        goes_on = level.left[node] >= 0
        node = level.left[node] + (x[row, level.feature[node]] > level.threshold[node])
        node = node[goes_on]
        row = row[goes_on]
        weight = weight[goes_on]
    return levels


def predict(forest: list[_TreeLevel], features: np.ndarray) -> float:
    """The mean of the leaves that one row of features reaches."""
    nodes, total = np.arange(TREES), 0.0
    for level in forest:
        total += level.mean[nodes[level.left[nodes] < 0]].sum()
        nodes = nodes[level.left[nodes] >= 0]
        nodes = level.left[nodes] + (
            features[level.feature[nodes]] > level.threshold[nodes]
        )
    return total / TREES


def _next_day_features(history: list[float], dow: int) -> np.ndarray:
    """As :func:`~gigatlas.operators.series.next_features`, in the order of ``FEATURES``."""
    week = np.array(history[-WEEK:], float)
    waves = [
        wave(2 * np.pi * k * dow / WEEK) for k in (1, 2) for wave in (np.sin, np.cos)
    ]
    lags = [week[-lag] for lag in LAGS]
    return np.array([*lags, week.mean(), week.std(), week[-3:].mean(), dow, *waves])


def fit_and_predict(features: DataFrame, seed: int, horizon: int) -> DataFrame:
    """The path of every series that has training days, with its ``tested`` days and guesses."""
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def work(series: pa.Table) -> pa.Table:
        days = series.sort_by("post_date").to_pylist()
        rows = np.array(
            [[day[name] for name in (*FEATURES, "postings")] for day in days], float
        )
        training = rows[[day["split"] == "train" for day in days]]
        if not len(training):
            return schema.empty_table()
        forest = fit_forest(training[:, :-1], training[:, -1], seed)

        tested = [
            {**day, "guess": predict(forest, row)}
            for day, row in zip(days, rows)
            if day["split"] == "test"
        ]
        last = days[-1]
        history = rows[-WEEK:, -1].tolist()
        for step in range(1, horizon + 1):
            history.append(
                predict(
                    forest, _next_day_features(history, (last["dow"] + step) % WEEK)
                )
            )
        path = {
            **last,
            "last_date": last["post_date"],
            "history": history,
            "tested": tested,
        }
        return pa.Table.from_pylist([path], schema)

    return features.groupBy(*SERIES_KEYS).applyInArrow(work, _RESULT_SCHEMA)


def predictions(paths: DataFrame) -> DataFrame:
    """The one-day-ahead predictions of the test days in :func:`fit_and_predict`."""
    days = paths.selectExpr(*SERIES_KEYS, "inline(tested)")
    return to_predictions(days, "'random_forest'", "guess")
