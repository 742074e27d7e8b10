"""Recommendations formatted as response documents for serving, one per request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.functions.numbers import round_half_even
from gigatlas.operators.search import LISTING, request_problem, valid_requests


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their rejection ``reason``."""
    return requests.withColumn("reason", request_problem()).filter("reason IS NOT NULL")


def build_responses(
    requests: DataFrame, recommendations: DataFrame, evaluation: DataFrame
) -> DataFrame:
    """Build a response for each valid request.

    Each response holds the ranked results and the single-row ``evaluation`` of the index.
    """
    result = F.struct(
        "rank",
        round_half_even("score", 4).alias("score"),
        round_half_even("similarity", 4).alias("similarity"),
        *LISTING,
    )
    top_k_lists = recommendations.groupBy("request_id").agg(
        F.sort_array(F.collect_list(result)).alias("results")
    )
    results = F.coalesce("results", F.array())
    return (
        valid_requests(requests)
        .join(top_k_lists, "request_id", "left")
        .select(
            "request_id",
            F.col("query_text").alias("query"),
            F.struct("category", "min_rate", "hybrid").alias("filters"),
            F.size(results).alias("n_results"),
            results.alias("results"),
            evaluation.select(F.struct("*")).scalar().alias("evaluation"),
        )
    )


def request_outcomes(responses: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the status, links and top score of each answered or rejected request."""
    answered = responses.selectExpr(
        "request_id",
        "if(n_results > 0, 'ok', 'no_match') AS status",
        "n_results",
        "results.link AS links",
        "get(results, 0).score AS top_score",
    )
    return answered.union(
        rejected.selectExpr("request_id", "reason", "0", "array()", "NULL")
    )
