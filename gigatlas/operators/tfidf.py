"""TF-IDF vectorisation of titles using unigrams and bigrams.

MLlib's ``IDF`` uses a different formula and lacks sublinear term frequency, so the vocabulary is
built with a plain aggregation. Its size is capped, so it can be broadcast to vectorise titles
without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.functions.text import search_tokens, unigrams_and_bigrams
from gigatlas.operators.lookups import StopWords, join_lookup
from gigatlas.sources.scratch import materialise

# A vector is four parallel arrays, rarest term first. ``tails`` holds the suffix L2 norm at each
# term. The similarity of two texts is at most the product of their suffix norms at the first shared
# term, which lets search prune most pairs.
# Weights and tails can be derived from the vocabulary, so only term IDs and counts are stored.
_RAW_COLUMNS = {"term_ids": "array<int>", "term_counts": "array<int>"}


def _tokenise_with_join(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenise each text into ``terms``, using a join to remove stop words."""
    new_columns = {
        "terms": search_tokens("title_lower", ()),
        "_text": F.monotonically_increasing_id(),
    }
    tokenised = materialise(texts.withColumns(new_columns), "words")
    text_words = tokenised.select(
        "_text", F.explode(F.array_distinct("terms")).alias("word")
    )
    stop_matches = (
        join_lookup(text_words, stop_words, ["word"], spread_by="_text")
        .groupBy("_text")
        .agg(F.collect_list("word").alias("_stopped"))
    )
    filtered_terms = F.expr(
        "filter(terms, word -> array_contains(_stopped, word) IS NOT TRUE)"
    )
    return (
        tokenised.join(stop_matches, "_text", "left")
        .withColumn("terms", filtered_terms)
        .drop("_text", "_stopped")
    )


def with_terms(texts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Replace ``title_lower`` with its unigram and bigram ``terms``, keeping duplicates."""
    if isinstance(stop_words, DataFrame):
        tokenised = _tokenise_with_join(texts, stop_words)
    else:
        tokenised = texts.withColumn("terms", search_tokens("title_lower", stop_words))
    return tokenised.drop("title_lower").withColumn(
        "terms", unigrams_and_bigrams("terms")
    )


def select_vocabulary_terms(titles: DataFrame, max_terms: int) -> DataFrame:
    """Select the most frequent terms that occur in at least two and at most half of the titles.

    ``titles`` is the output of :func:`with_terms`. ``term_id`` starts at 0 and is assigned by
    ascending document frequency.
    """
    # Append a null sentinel term to every title so that its count gives the number of titles.
    term_stats = materialise(
        titles.selectExpr("sort_array(terms) AS terms")
        .selectExpr(
            "terms", "posexplode(array_append(terms, string(NULL))) AS (at, term)"
        )
        .groupBy("term")
        .agg(
            F.expr(
                "count_if(at = 0 OR term IS DISTINCT FROM get(terms, at - 1)) AS doc_freq"
            ),
            F.count("*").alias("total_count"),
        )
        .filter("doc_freq >= 2"),
        "term-usage",
    )
    n_titles = term_stats.filter("term IS NULL").select("doc_freq").scalar()
    return (
        term_stats.filter(2 * F.col("doc_freq") <= n_titles)
        .orderBy(F.desc("total_count"), "term")
        .limit(max_terms)
        .withColumn("idf", 1 + F.log((1.0 + n_titles) / (1 + F.col("doc_freq"))))
        .withColumn(
            "term_id", F.row_number().over(Window.orderBy("doc_freq", "term")) - 1
        )
    )


def _list_indices_and_offsets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index of each value and the zero-based list offsets."""
    offsets = lists.offsets.to_numpy()
    return np.repeat(np.arange(len(lists)), np.diff(offsets)), offsets - offsets[0]


def _suffix_norms(weights: pa.Array) -> pa.Array:
    (row_ids, offsets), squares = (
        _list_indices_and_offsets(weights),
        weights.flatten().to_numpy() ** 2,
    )
    cumulative_sum = np.cumsum(squares)
    norms = np.sqrt(cumulative_sum[offsets[row_ids + 1] - 1] - cumulative_sum + squares)
    return pa.ListArray.from_arrays(offsets, norms)


def _l2_normalise(raw_weights: pa.Array) -> pa.Array:
    (row_ids, offsets), values = (
        _list_indices_and_offsets(raw_weights),
        raw_weights.flatten().to_numpy(),
    )
    return pa.ListArray.from_arrays(
        offsets, values / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
    )


def _raw_weights(
    term_ids: pa.Array, term_counts: pa.Array, idf: np.ndarray
) -> pa.Array:
    ids, counts = (lists.flatten().to_numpy() for lists in (term_ids, term_counts))
    return pa.ListArray.from_arrays(
        _list_indices_and_offsets(term_ids)[1], (1 + np.log(counts)) * idf[ids]
    )


def _raw_vectors(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Convert a batch of term lists to sparse vectors of term IDs and counts."""
    term_ids = (
        pc.index_in(texts.flatten(), value_set=vocabulary).fill_null(-1).to_numpy()
    )
    row_ids = pc.list_parent_indices(texts).to_numpy()
    packed_keys, counts = np.unique(
        ((row_ids << 32) + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (packed_keys, counts)
    ]
    return pa.StructArray.from_arrays(lists, list(_RAW_COLUMNS))


@dataclass(frozen=True)
class Vocabulary:
    """The stored output of :func:`select_vocabulary_terms` and the stop words excluded from it."""

    terms: DataFrame
    stop_words: StopWords

    @cached_property
    def _entries(self) -> pa.Table:
        return (
            self.terms.select("term_id", "term", "doc_freq", "idf")
            .toArrow()
            .sort_by("term_id")
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self.terms.sparkSession.sparkContext.broadcast(
            (self._entries["term"].combine_chunks(), self._entries["idf"].to_numpy())
        )

    @cached_property
    def _weigh_terms(self) -> Callable[[str], Column]:
        broadcast_vocab = self._shared

        @F.arrow_udf(
            ", ".join(f"{name} {dtype}" for name, dtype in _RAW_COLUMNS.items())
        )
        def weigh_terms(texts: pa.Array) -> pa.Array:
            return _raw_vectors(texts, broadcast_vocab.value[0])

        return weigh_terms

    def first_id_in(self, min_doc_freq: int) -> int:
        """Return the lowest ``term_id`` with a document frequency of at least ``min_doc_freq``."""
        return int(np.searchsorted(self._entries["doc_freq"].to_numpy(), min_doc_freq))

    def weigh(self, titles: DataFrame, raw: bool = False) -> DataFrame:
        """Replace ``terms`` with an L2-normalised vector of ``(1 + ln count) * idf`` weights.

        Out-of-vocabulary terms are ignored, so a vector may be empty. With ``raw``, vectors hold
        only term IDs and counts; use :meth:`reweigh` to add the weights.
        """
        encoded = titles.withColumn("terms", self._weigh_terms("terms"))
        vectors = encoded.select("*", "terms.*").drop("terms")
        return vectors if raw else self.reweigh(vectors)

    def reweigh(self, raw_vectors: DataFrame) -> DataFrame:
        """Add ``weights`` and ``tails`` to raw vectors. Each is computed only if it is used."""
        broadcast_vocab = self._shared

        @F.arrow_udf("array<double>")
        def weigh_counts(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
            return _l2_normalise(
                _raw_weights(term_ids, term_counts, broadcast_vocab.value[1])
            )

        weights = weigh_counts("term_ids", "term_counts")
        suffix_norms = F.arrow_udf(_suffix_norms, "array<double>")(weights)
        return raw_vectors.withColumns({"weights": weights, "tails": suffix_norms})

    def vectorise(self, texts: DataFrame, raw: bool = False) -> DataFrame:
        """Replace ``title_lower`` with its TF-IDF vector."""
        return self.weigh(with_terms(texts, self.stop_words), raw)
