"""Incrementally maintain the top matches for saved searches from a stream of raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigatlas.operators import cleaning, search
from gigatlas.operators.queries import top_k_per_query
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.operators.tfidf import Vocabulary
from gigatlas.sources.scratch import materialise
from gigatlas.sources.versioned import VersionedTable
from gigatlas.streaming import arrivals

_MATCH_KEYS = ("query_id", "top_k", "link")


def _matches_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    return arrivals.stream_table(spark, f"{job_dir}/matches")


def maintain_search_matches(
    raw: DataFrame,
    job_dir: str,
    requests: DataFrame,
    vocabulary: Vocabulary,
    taxonomy: Taxonomy,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each valid request's top-k links for :func:`read_search_matches`.

    Each link is ranked by its highest similarity. The stored matches are the only state needed: the
    k-th score never decreases, so an evicted match can never qualify again. Combined with a few
    candidate matches from the batch, they give each request a score threshold, so even the first
    batch is not scored in full.
    """
    queries = search.request_queries(requests, vocabulary)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        matches_table = _matches_table(batch_df.sparkSession, job_dir)
        if matches_table.has(label):
            return
        valid_postings = cleaning.normalise_titles(
            cleaning.pay_columns(cleaning.filter_valid_postings(batch_df))
        )
        titles = classify_titles(valid_postings, taxonomy).select(
            *search.SEARCHED, "link"
        )
        documents = materialise(vocabulary.vectorise(titles), "arrived")

        def merge_top_k(new_matches: DataFrame) -> DataFrame:
            scores = new_matches.selectExpr(*_MATCH_KEYS, "similarity AS score")
            if matches_table.exists():
                scores = scores.union(matches_table.read().select(*scores.columns))
            max_scores = scores.groupBy(*_MATCH_KEYS).agg(F.max("score").alias("score"))
            return top_k_per_query(max_scores, "link")

        kth_matches = merge_top_k(
            queries.scouted_matches(documents, vocabulary)
        ).filter("rank = top_k")
        thresholds = materialise(
            kth_matches.selectExpr("query_id", "score AS floor"), "floors"
        )
        matches_table.replace(
            merge_top_k(queries.with_floors(thresholds).matches(documents)), label
        )

    return arrivals.start(raw, job_dir, process_batch, every)


def read_search_matches(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read each request's ranked links as of the last completed batch."""
    matches = _matches_table(spark, job_dir).read()
    return matches.selectExpr(
        "query_id AS request_id", "rank", "link", "score AS similarity"
    )
