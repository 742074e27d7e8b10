import math
import re
from collections import Counter

import numpy as np
import pytest
from gigatlas.operators import keyword_model
from tests.support import make_clean_postings, column, make_input_table, collect_records

WORDS = ["java", "javascript", "script", "logo", "need", "x" * 300 + "logo"]


@pytest.fixture(scope="module")
def postings(spark):
    rng = np.random.default_rng(0)
    titles = [" ".join(rng.choice(WORDS, rng.integers(0, 4))) for _ in range(300)]
    return make_clean_postings(
        spark,
        (
            {
                "title": title,
                "is_hourly": False,
                "budget": 10.0 * rng.integers(1, 6 + len(title) % 7),
            }
            for title in titles
        ),
    )


@pytest.fixture(scope="module")
def stop_words(spark):
    return make_input_table(spark, "stop_words", [("need",), ("*",)])


def mann_whitney_reference(sample_a, sample_b):
    """Compute the Mann-Whitney U statistic and p-value by brute-force pairwise comparison."""
    u = sum((a > b) + (a == b) / 2 for a in sample_a for b in sample_b)
    n = len(sample_a) + len(sample_b)
    n_pairs = len(sample_a) * len(sample_b)
    tie_term = sum(t**3 - t for t in Counter(sample_a + sample_b).values())
    sigma = math.sqrt(n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1))))
    return u, min(1, math.erfc((abs(u - n_pairs / 2) - 0.5) / sigma / math.sqrt(2)))


def assert_matches_ridge_solution(model, postings):
    for pay_type in {row["pay_type"] for row in model}:
        model_rows = [row for row in model if row["pay_type"] == pay_type]
        training_rows = [
            row
            for row in postings
            if row["pay_type"] == pay_type and row["pay_analysable"]
        ]
        tokens = [
            set(re.findall(r"[a-z][a-z0-9+#.]+", row["title_lower"]))
            for row in training_rows
        ]
        x = np.array(
            [[row["keyword"] in title for row in model_rows] + [1] for title in tokens],
            float,
        )
        penalty = np.diag([1.0] * len(model_rows) + [0.0])
        expected = np.linalg.solve(
            x.T @ x + penalty, x.T @ np.log([row["pay_value"] for row in training_rows])
        )
        actual = [
            *(row["coefficient"] for row in model_rows),
            model_rows[0]["intercept"],
        ]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_lbfgs_solver_matches_closed_form_ridge_solution(postings, stop_words):
    model = collect_records(
        keyword_model.keyword_pay_model(postings, stop_words, 10, solver="l-bfgs")
    )
    assert len(model) == len(WORDS) - 1
    assert_matches_ridge_solution(model, collect_records(postings))
