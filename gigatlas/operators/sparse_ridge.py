"""Ridge regression on sparse binary bag-of-words features, in a single pass over the texts.

The Gram matrix of the normal equations holds only word co-occurrence counts, so Spark computes it
once. Conjugate gradient then runs distributed matrix-vector products on the materialised counts.
Correlated words would slow convergence, so the block of the most frequent words is inverted up
front as a preconditioner.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.sources.scratch import materialise

PRECONDITIONER_BLOCK_SIZE = 2_048
_MAX_ITERATIONS = 5_000
_RESIDUAL_TOLERANCE = 1e-6


def _pair_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Count texts (``n``) per feature pair ``low <= high``, and sum ``label`` on the diagonal.

    Words are indexed from 1. Feature 0 is the intercept, which is present in every text.
    """
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode_tokens(tokens: pa.Array) -> pa.Array:
        word_ids = (
            pc.index_in(tokens.flatten(), value_set=broadcast_vocab.value)
            .fill_null(-1)
            .to_numpy()
        )
        row_ids = pc.list_parent_indices(tokens).to_numpy()[word_ids >= 0]
        offsets = np.searchsorted(row_ids, np.arange(len(tokens) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, word_ids[word_ids >= 0] + 1)

    features = F.sort_array(F.array_append(encode_tokens("tokens"), 0))
    return (
        texts.select("label", features.alias("features"))
        .selectExpr("*", "posexplode(features) AS (at, high)")
        .selectExpr("label", "high", "explode(slice(features, 1, at + 1)) AS low")
        .groupBy("low", "high")
        .agg(F.count("*").alias("n"), F.expr("sum(if(low = high, label, 0)) AS label"))
    )


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _symmetric_matvec(pairs: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Multiply the symmetric Gram matrix from :func:`_pair_counts` by a vector."""
    size = len(vector)
    broadcast_vector = pairs.sparkSession.sparkContext.broadcast(vector)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            low, high, n = (column.to_numpy() for column in batch.columns)
            np.add.at(total, low, n * broadcast_vector.value[high])
            np.add.at(total, high, n * broadcast_vector.value[low] * (low != high))
        (nonzero_indices,) = np.nonzero(total)
        yield pa.record_batch(
            {"feature": nonzero_indices, "part": total[nonzero_indices]}
        )

    partial_sums = pairs.select("low", "high", "n").mapInArrow(
        multiply_partition, "feature bigint, part double"
    )
    product = np.bincount(
        *_collect_numpy_columns(partial_sums.groupBy("feature").agg(F.sum("part"))),
        size,
    )
    broadcast_vector.destroy()
    return product


def _build_preconditioner(
    pairs: DataFrame, diagonal: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a block Jacobi preconditioner: exact on the leading features, diagonal on the rest."""
    size = min(len(diagonal), PRECONDITIONER_BLOCK_SIZE + 1)
    low, high, n = _collect_numpy_columns(
        pairs.filter(F.col("high") < size).select("low", "high", "n")
    )
    block = np.zeros((size, size))
    block[low, high] = block[high, low] = n
    np.fill_diagonal(block, diagonal[:size])
    inverse = np.linalg.inv(block)
    return lambda vector: np.append(
        inverse @ vector[:size], vector[size:] / diagonal[size:]
    )


def fit(
    texts: DataFrame, vocabulary: pa.Array, penalty: float
) -> tuple[float, np.ndarray]:
    """Regress ``label`` on ``tokens``; return the unpenalised intercept and ridge coefficients.

    Tokens must be distinct within each text. For faster convergence, order ``vocabulary`` by
    descending frequency.
    """
    pairs = materialise(_pair_counts(texts, vocabulary), "word-pairs")
    penalties = np.append(0.0, np.full(len(vocabulary), penalty))
    feature_ids, *sums = _collect_numpy_columns(
        pairs.filter("low = high").select("low", "n", "label")
    )
    counts, residual = (
        np.bincount(feature_ids, values, len(penalties)) for values in sums
    )
    precondition = _build_preconditioner(pairs, counts + penalties)

    solution = np.zeros(len(penalties))
    direction = precondition(residual)
    rho = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= _RESIDUAL_TOLERANCE:
            return float(solution[0]), solution[1:]
        matvec = _symmetric_matvec(pairs, direction) + penalties * direction
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        preconditioned_residual = precondition(residual)
        previous_rho = rho
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / previous_rho * direction
    raise ArithmeticError(f"the regression did not converge in {_MAX_ITERATIONS} steps")
