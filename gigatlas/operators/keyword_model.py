"""Keyword pay premiums, estimated jointly to control for co-occurring keywords."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gigatlas.operators import sparse_ridge
from gigatlas.operators.frames import union_by_name
from gigatlas.operators.keywords import KEYS, paid_tokens, without_stop_words
from gigatlas.session import run_concurrently
from gigatlas.sources.scratch import materialise

# MLlib's normal equations are dense, so memory per task is quadratic in the number of keywords.
MAX_DENSE_KEYWORDS = 1_024

# (keywords, intercept, keyword coefficients)
_Model = tuple[pa.Array, float, np.ndarray]


def _fit_with_mllib(
    titles: DataFrame, frequent: DataFrame, track: Row, solver: str
) -> _Model:
    encoder = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=track.n_keywords
    ).fit(frequent.selectExpr("array(keyword) AS tokens"))
    model = LinearRegression(
        regParam=track.strength,
        standardization=False,
        solver=solver,
        tol=1e-14,
        maxIter=5_000,
    ).fit(encoder.transform(titles))
    return pa.array(encoder.vocabulary), model.intercept, model.coefficients.toArray()


def _fit_with_pair_counts(
    titles: DataFrame, frequent: DataFrame, penalty: float
) -> _Model:
    ranked = frequent.toArrow().sort_by(
        [("n_postings", "descending"), ("keyword", "ascending")]
    )
    keywords = ranked["keyword"].combine_chunks()
    return keywords, *sparse_ridge.fit(titles, keywords, penalty)


def _fit_pay_type_model(
    titles: DataFrame, frequent: DataFrame, track: Row, penalty: float, solver: str
) -> DataFrame:
    fit_inputs = [
        df.filter(F.col("pay_type") == track.pay_type) for df in (titles, frequent)
    ]
    if solver == "auto" and track.n_keywords > MAX_DENSE_KEYWORDS and penalty > 0:
        keywords, intercept, coefficients = _fit_with_pair_counts(*fit_inputs, penalty)
    else:
        keywords, intercept, coefficients = _fit_with_mllib(*fit_inputs, track, solver)
    coefficient_table = pa.table({"keyword": keywords, "coefficient": coefficients})
    return titles.sparkSession.createDataFrame(coefficient_table).withColumns(
        {"pay_type": F.lit(track.pay_type), "intercept": F.lit(intercept)}
    )


def keyword_pay_model(
    postings: DataFrame,
    stop_words: DataFrame,
    min_rows: int,
    penalty: float = 1.0,
    solver: str = "auto",
) -> DataFrame:
    """Fit a ridge regression of log pay on the presence of each frequent keyword, per pay type.

    Minimises the squared errors plus ``penalty`` times the squared coefficients. The ``auto``
    solver uses MLlib for small vocabularies and :mod:`~gigatlas.operators.sparse_ridge` for large
    ones, both in one pass over the titles. Any other ``solver`` is passed through to MLlib.
    """
    log_pay = paid_tokens(postings).selectExpr(
        "pay_type", "ln(pay_value) AS label", "tokens"
    )
    titles = materialise(log_pay, "log-pay")
    counts = (
        titles.select("pay_type", F.explode("tokens").alias("keyword"))
        .groupBy(*KEYS)
        .agg(F.count("*").alias("n_postings"))
        .filter(F.col("n_postings") >= min_rows)
    )
    frequent = materialise(without_stop_words(counts, stop_words), "frequent-keywords")
    # MLlib divides the squared errors by the row count, and the penalty by the label's standard
    # deviation.
    pay_type_params = (
        titles.groupBy("pay_type")
        .agg((penalty * F.stddev_pop("label") / F.count("*")).alias("strength"))
        .join(
            frequent.groupBy("pay_type").agg(F.count("*").alias("n_keywords")),
            "pay_type",
        )
        .collect()
    )
    fit = partial(_fit_pay_type_model, titles, frequent, penalty=penalty, solver=solver)
    fit_jobs = {params.pay_type: partial(fit, params) for params in pay_type_params}
    models = run_concurrently(postings.sparkSession, fit_jobs).values()
    empty_model = frequent.limit(0).selectExpr(
        *KEYS, "0D AS coefficient", "0D AS intercept"
    )
    return frequent.join(union_by_name([empty_model, *models]), KEYS).withColumn(
        "premium_pct", 100 * F.expm1("coefficient")
    )
