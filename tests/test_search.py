import json
import math
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from gigatlas.operators.tfidf import Vocabulary
from gigatlas.sources.scratch import materialise
from gigatlas.sources.search_index import SearchIndex, fit_vectors
from tests.support import (
    assert_same_rows,
    make_clean_postings,
    make_input_table,
    collect_by_key,
    collect_records,
)

WORDS = "logo design data analyst python senior remote shop video poster café the need".split()
DUPLICATE_TITLE = "senior logo design"
REQUESTS = [
    (1, "logo design", 50, None, None, True),
    (2, "Senior PYTHON data analyst &amp; caf&eacute;", None, "", None, None),
    (3, "poster shop", 3, "Design", 25.0, False),
    (4, "the need", None, None, None, None),
    (5, "x", None, None, None, None),
    (6, "logo", 51, None, None, None),
    (7, "logo", 5, None, float("nan"), None),
    (8, "zebra", 5, None, None, True),
]


@pytest.fixture(scope="module")
def postings(spark):
    """Postings with random titles: a third are duplicates, one is empty, two share a rare term."""
    rng = np.random.default_rng(0)
    titles = [" ".join(rng.choice(WORDS, rng.integers(1, 7))) for _ in range(600)]
    return make_clean_postings(
        spark,
        (
            {
                "title": title,
                "hourly_low": None,
                "hourly_high": rng.choice([None, 10.0, 50.0]),
                "published_date": f"2024-03-{rng.integers(10, 20)} 10:00:00+00:00",
            }
            for title in rng.permutation(
                [*titles, *[DUPLICATE_TITLE] * 300, "", "zebra", "zebra logo"]
            )
        ),
    )


@pytest.fixture(scope="module")
def stop_words(spark):
    return make_input_table(spark, "stop_words", [("need",)])


class BruteForceTfidf:
    """Reference TF-IDF implementation that scores a query against every posting."""

    def __init__(self, postings):
        self.rows = collect_by_key(postings, "seq")
        doc_freqs = Counter(
            term
            for row in self.rows.values()
            for term in self.terms(row["title_lower"])
        )
        n = len(self.rows)
        self.idf = {
            t: 1 + math.log((1 + n) / (1 + df))
            for t, df in doc_freqs.items()
            if 2 <= df <= n / 2
        }
        self.vectors = {
            seq: self.vector(row["title_lower"]) for seq, row in self.rows.items()
        }

    @staticmethod
    def terms(text):
        tokens = [token for token in text.split() if token not in ("the", "need", "&")]
        return Counter(tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])])

    def vector(self, text):
        weights = {
            t: (1 + math.log(n)) * self.idf[t]
            for t, n in self.terms(text).items()
            if t in self.idf
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def similarities(self, text):
        query = self.vector(text).items()
        scores = {
            seq: sum(w * v.get(t, 0) for t, w in query)
            for seq, v in self.vectors.items()
        }
        return {seq: score for seq, score in scores.items() if score > 0}

    def nearest(self, source_seq):
        scores = self.similarities(self.rows[source_seq]["title_lower"])
        return get_top_k(
            {seq: score for seq, score in scores.items() if seq != source_seq}, 10
        )


def get_top_k(scores, k):
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:k]


def lists(df, key_col, score_col):
    rankings = defaultdict(list)
    for row in sorted(collect_records(df), key=lambda row: row["rank"]):
        rankings[row[key_col]].append((row["seq"], pytest.approx(row[score_col])))
        assert row["rank"] == len(rankings[row[key_col]])
    return rankings


@pytest.fixture(scope="module")
def brute(postings):
    return BruteForceTfidf(postings)


def make_dense_vectors(stop_words, n_titles, path):
    """Build TF-IDF vectors for synthetic seven-word titles, with eight choices per position."""
    word_exprs = (
        f"'slot{slot}word' || pmod(xxhash64(id, {slot}), 8)" for slot in range(7)
    )
    titles_df = stop_words.sparkSession.range(n_titles).selectExpr(
        "id AS seq", f"concat_ws(' ', {', '.join(word_exprs)}) AS title_lower"
    )
    return materialise(
        fit_vectors(titles_df, stop_words, str(path), 60_000)[1], "vectors"
    )


def test_interrupted_rebuild_preserves_previous_index(
    spark, postings, stop_words, tmp_path, monkeypatch
):
    titles_df = postings.select("seq", "title_lower")
    previous = SearchIndex.build(titles_df, stop_words, str(tmp_path), 60_000)
    monkeypatch.setattr(
        Vocabulary, "weigh", Mock(side_effect=RuntimeError("stopped midway"))
    )
    with pytest.raises(RuntimeError, match="stopped midway"):
        SearchIndex.build(titles_df, stop_words, str(tmp_path), 3)
    assert_same_rows(
        SearchIndex.load(spark, str(tmp_path)).term_weights(), previous.term_weights()
    )
