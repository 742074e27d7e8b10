"""Exact top-k similarity search for a batch of query vectors over unindexed postings.

Postings are joined to queries on their terms. Scoring every pair that shares a common term would
cover a large fraction of the postings per query, so the search runs in two passes. The first scores
a bounded number of postings for each of a query's rarest terms and takes the k-th best score as a
similarity threshold (``floor``). The second scores only pairs whose upper bound, derived from both
vectors' weights and ``tails``, reaches that threshold. No true top-k result is pruned.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.functions.numbers import ranking_key
from gigatlas.operators.lookups import can_broadcast, salted_join
from gigatlas.operators.ranks import top_per_group
from gigatlas.operators.tfidf import Vocabulary
from gigatlas.sources.scratch import materialise

MAX_K = 50
# Subtracted from thresholds so that scores which tie with them after rounding are not pruned.
TIE_MARGIN = 1e-7
FILTERS = ("in_category", "min_rate")
FILTER_CONDITION = """
    (in_category IS NULL OR category = in_category) AND (min_rate IS NULL OR hourly_mid >= min_rate)
"""

# The first pass probes a query's terms up to the first with at least this document frequency, and
# considers at most this many titles per term and category.
_PROBE_TITLES = 200
_QUERY_VECTOR = {
    "term_ids": "query_terms",
    "weights": "query_weights",
    "tails": "query_tails",
}


def _entries(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "*", "posexplode(term_ids) AS (at, term_id)"
    ).selectExpr("*", "weights[at] AS weight", "nvl(get(tails, at + 1), 0) AS rest")


@dataclass(frozen=True)
class Queries:
    """Query vectors with ``query_id``, ``top_k``, filters and a similarity threshold (``floor``).

    ``entry_id`` names the column that uniquely identifies a searched entry within a term.
    """

    rows: DataFrame
    fit_in_memory: bool
    entry_id: str = "seq"

    @classmethod
    def of(cls, vectors: DataFrame) -> "Queries":
        """Materialise query vectors. A null ``in_category`` or ``min_rate`` means no filter."""
        renamed = vectors.drop("term_counts").withColumnsRenamed(_QUERY_VECTOR)
        rows = materialise(renamed.withColumn("floor", F.lit(0.0)), "queries")
        per_term = rows.select(
            "query_id", "in_category", F.posexplode_outer("query_weights")
        )
        return cls(rows, can_broadcast(per_term))

    def with_floors(self, thresholds: DataFrame) -> "Queries":
        """Return a copy that uses each ``floor`` in ``thresholds`` as the minimum similarity."""
        rows = self.rows.drop("floor").join(thresholds, "query_id", "left")
        threshold = F.coalesce(F.col("floor") - TIE_MARGIN, F.lit(0.0))
        return replace(self, rows=rows.withColumn("floor", threshold))

    def join(self, entries: DataFrame, query_rows: DataFrame, *keys: str) -> DataFrame:
        """Join entries to ``query_rows``, which must have at most one row per query and term."""
        if self.fit_in_memory:
            return entries.join(F.broadcast(query_rows), list(keys))
        return salted_join(entries, query_rows, keys, spread_by=self.entry_id)

    def details(self) -> DataFrame:
        """Return the queries without their vector columns."""
        return self.rows.drop(*_QUERY_VECTOR.values())

    def terms(self, condition: str = "true") -> DataFrame:
        """Return one row per query and ``term_id``, with the :meth:`details` and term weight."""
        return (
            self.rows.select("*", F.posexplode("query_terms").alias("place", "term_id"))
            .filter(condition)
            .selectExpr(
                "*",
                "query_weights[place] AS query_weight",
                "nvl(get(query_tails, place + 1), 0) AS query_rest",
                "floor / query_tails[place] AS least_tail",
            )
            .drop(*_QUERY_VECTOR.values())
        )

    def telling_terms(self) -> DataFrame:
        """Return the query terms that pass the prefix filter.

        Only these can be the rarest term shared with a match that reaches the threshold.
        """
        return self.terms("query_tails[place] >= floor")

    def meetings(self, entries: DataFrame, terms: DataFrame) -> DataFrame:
        """Return candidate query-entry pairs that satisfy the query's filters.

        Pairs whose similarity upper bound (``at_best``) is below the threshold are pruned.
        """
        return (
            self.join(entries, terms, "term_id")
            .withColumn("at_best", F.expr("weight * query_weight + rest * query_rest"))
            .filter("at_best >= floor")
            .filter(FILTER_CONDITION)
        )

    def scouted_meetings(self, entries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return first-pass candidates: the highest-weight entries for each query's rarest terms.

        The candidate count does not grow with the number of postings, even for common terms.
        """
        first_common_id = vocabulary.first_id_in(_PROBE_TITLES)
        rarest_terms = self.terms(
            f"place = 0 OR get(query_terms, place - 1) < {first_common_id}"
        )
        top_entries = top_per_group(
            self.join(entries, rarest_terms.select("term_id").distinct(), "term_id"),
            ["term_id", "category"],
            [F.desc("weight"), F.desc(self.entry_id)],
            _PROBE_TITLES,
        )
        return self.meetings(top_entries.drop("rank"), rarest_terms)

    def _scored(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate pairs by keeping only their first shared term, and compute ``similarity``."""
        dot_product = """
            aggregate(array_intersect(term_ids, query_terms), 0D, (total, term) -> total
                + element_at(weights, int(array_position(term_ids, term)))
                * element_at(query_weights, int(array_position(query_terms, term))))
        """
        vectors = self.rows.select("query_id", "query_terms", "query_weights")
        return (
            self.join(candidates, vectors, "query_id")
            .filter(
                "place = 0 OR NOT arrays_overlap(slice(query_terms, 1, place), term_ids)"
            )
            .withColumn("similarity", F.expr(dot_product))
        )

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return all query-posting pairs that reach the threshold, and possibly some below it."""
        return self._scored(self.meetings(_entries(documents), self.telling_terms()))

    def scouted_matches(
        self, documents: DataFrame, vocabulary: Vocabulary
    ) -> DataFrame:
        """Score each query's first-pass candidates from :meth:`scouted_meetings`."""
        return self._scored(self.scouted_meetings(_entries(documents), vocabulary))


def top_k_per_query(scored: DataFrame, tie_break: str, max_k: int = MAX_K) -> DataFrame:
    """Return each query's ``top_k`` rows by ``score``, with their ``rank``."""
    order = [ranking_key("score").desc(), tie_break]
    return top_per_group(scored, ["query_id"], order, max_k).filter("rank <= top_k")
