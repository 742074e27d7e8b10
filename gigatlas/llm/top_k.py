"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi 2012).

Adding one coordinate maps all vectors onto a sphere, where the highest inner products are the
nearest neighbours. Vectors and queries are partitioned into cells by their nearest pivot, and
summary statistics are collected per cell. The vectors closest to the pivots give each query an
upper bound on its search radius; the cell extents then prune cells by the triangle inequality.

Neighbouring cells are packed into equal-sized blocks, and a skewed cell is split across several.
A row is replicated only to the blocks on the other side of the join that may hold a match. Each
block pair is scored with one exact integer matrix product, and the partial results are merged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gigatlas.llm.batches import Batches, map_batches
from gigatlas.llm.corpus import bounded_sample, dedupe_by_id
from gigatlas.operators.ranks import top_per_group
from gigatlas.session import SHUFFLE_PARTITIONS
from gigatlas.sources.scratch import materialise

BLOCK_BYTES = 32 << 20
MAX_PIVOTS = 1_024
# Bounds are widened by far more than the rounding error of distances on the unit sphere.
_TOLERANCE = 1e-5
_MAX_MATRIX_CELLS = 1 << 21
_SMALL_ROW_COUNT = 4_096
_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31}
_TILE_KEYS = ["query_block", "data_block"]
_INT64_MAX = np.iinfo(np.int64).max


def quantise(column: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    is_finite = f"forall({column}, x -> nvl(abs(double(x)) < double('inf'), false))"
    return F.expr(
        f"if({is_finite}, transform({column}, x -> floor({scale} * double(x))), NULL)"
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _slice_batches(batches: Batches, n_columns: int) -> Batches:
    """Slice batches to bound the size of a matrix with ``n_columns`` columns per batch row."""
    size = max(_MAX_MATRIX_CELLS // n_columns, 1)
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, batch.num_rows, size)
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto a sphere where ranking by distance matches ranking by inner product."""

    width: int
    longest: float

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool = False
    ) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.width + 1).astype(float)
        norms = np.linalg.norm(matrix, axis=1)
        if are_queries:
            return matrix / np.maximum(norms, 1)[:, None]
        matrix[:, -1] = np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        return matrix / self.longest


@dataclass(frozen=True)
class _Cells:
    """Per-cell row counts and extents (max of pivot distance + search radius) for one join side."""

    sizes: np.ndarray
    extents: np.ndarray
    block_rows: int

    @classmethod
    def of(cls, assigned_df: DataFrame, n_pivots: int, block_rows: int) -> "_Cells":
        sizes = np.zeros(n_pivots, np.int64)
        extents = np.full(n_pivots, -np.inf)
        stats_df = assigned_df.groupBy("cell").agg(
            F.count("*"), F.expr("max(distance + reach)")
        )
        for cell, size, extent in stats_df.collect():
            sizes[cell], extents[cell] = size, extent
        return cls(sizes, extents, block_rows)

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.sizes.sum() / self.block_rows)

    def block_of(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each row's block, ordering rows by cell and spreading them within it by salt."""
        return (
            self.sizes.cumsum()[cells] - 1 - salts % self.sizes[cells]
        ) // self.block_rows

    def blocks_near(
        self, distances: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pair each row of the other side with every block containing a cell it may match."""
        in_range = (distances - radii[:, None] <= self.extents + _TOLERANCE) & (
            self.sizes > 0
        )
        prefix_counts = np.pad(in_range.cumsum(axis=1), ((0, 0), (1, 0)))
        cell_ends = self.sizes.cumsum()
        block_bounds = self.block_rows * np.arange(self.n_blocks + 1)
        start_cells = np.searchsorted(cell_ends, block_bounds[:-1], side="right")
        stop_cells = np.searchsorted(cell_ends - self.sizes, block_bounds[1:])
        return np.nonzero(prefix_counts[:, stop_cells] > prefix_counts[:, start_cells])


def _nearest_neighbour_tour(points: np.ndarray) -> np.ndarray:
    """Order points greedily so that each is followed by its nearest unvisited neighbour."""
    distances = _pairwise_distances(points, points)
    order = [0]
    while len(order) < len(points):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return points[order]


def _assign_cells(
    df: DataFrame,
    sphere: _SphereTransform,
    pivots: np.ndarray,
    candidates: np.ndarray | None,
    k: int,
) -> DataFrame:
    """Materialise rows with their ``cell``, pivot ``distance`` and search radius (``reach``).

    A query's radius covers ``k + 1`` candidate neighbours, since one may be a self-match. Data
    vectors are assigned with ``candidates`` set to None and get a radius of zero.
    """
    are_queries = candidates is not None

    def assign_batches(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, len(pivots) * (k + 1)):
            points = sphere.points(batch["vector"], are_queries)
            distances = _pairwise_distances(points, pivots)
            radii = np.full(len(points), np.inf if are_queries else 0.0)
            if are_queries and len(candidates) > k:
                radii = np.partition(_pairwise_distances(points, candidates), k)[:, k]
            columns = [
                *batch.columns,
                distances.argmin(axis=1),
                distances.min(axis=1),
                radii,
            ]
            yield pa.record_batch(
                columns, ["id", "vector", "cell", "distance", "reach"]
            )

    schema = f"{df.schema.toDDL()}, cell bigint, distance double, reach double"
    assigned_df = map_batches(df, assign_batches, schema)
    return materialise(
        assigned_df.withColumn("lot", F.xxhash64("id")), "placed-vectors"
    )


def _replicate_to_blocks(
    assigned_df: DataFrame,
    to_points: Callable,
    pivots: np.ndarray,
    own_cells: _Cells,
    other_cells: _Cells,
) -> DataFrame:
    """Tag each row with its own block and replicate it per candidate block on the other side."""

    def assign_blocks(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, max(len(pivots), other_cells.n_blocks)):
            distances = _pairwise_distances(to_points(batch["vector"]), pivots)
            rows, blocks = other_cells.blocks_near(distances, batch["reach"].to_numpy())
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            own_blocks = own_cells.block_of(
                batch["cell"].to_numpy(), batch["lot"].to_numpy()
            )
            columns = [
                batch["id"],
                batch["vector"],
                own_blocks,
                pa.ListArray.from_arrays(offsets, blocks),
            ]
            yield pa.record_batch(columns, ["id", "vector", "home", "partners"])

    base_schema = assigned_df.select("id", "vector").schema.toDDL()
    blocks_df = map_batches(
        assigned_df,
        assign_blocks,
        f"{base_schema}, home bigint, partners array<bigint>",
    )
    return blocks_df.select("id", "vector", "home", F.explode("partners"))


def _exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that keeps inner products exact, falling back to Python integers."""
    max_abs = max(float(vectors.max(initial=0)), -float(vectors.min(initial=0)))
    bound = np.abs(queries, dtype=float).sum(axis=1).max(initial=0) * max_abs
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object


def _iter_top_scores(
    scores: np.ndarray, wanted: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's top column and score, one rank at a time; ties go to the lowest index."""
    if scores.dtype == object:
        scores = np.clip(scores, -_INT64_MAX, _INT64_MAX).astype(np.int64)
    rows = np.arange(len(scores))
    for _ in range(min(wanted, scores.shape[1])):
        columns = scores.argmax(axis=1)
        yield columns, scores[rows, columns].astype(np.int64)
        scores[rows, columns] = -_INT64_MAX - 1


def _block_top_k(
    queries: pa.Table, data: pa.Table, width: int, wanted: int
) -> pa.Table:
    """Return the top ``wanted`` vectors per query in one block pair; ties go to the smaller id."""
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    vec_ids = data["id"].to_numpy()
    query_matrix = _to_padded_matrix(queries["vector"], width)
    data_matrix = _to_padded_matrix(data["vector"], width)
    dtype = _exact_dtype(query_matrix, data_matrix)
    query_matrix = query_matrix.astype(dtype)
    data_matrix = data_matrix.astype(dtype)

    results = [np.empty((3, 0), np.int64)]
    step = _MAX_MATRIX_CELLS // (len(vec_ids) + 1) + 1
    for start in range(0, len(query_matrix), step):
        top_scores = _iter_top_scores(
            query_matrix[start : start + step] @ data_matrix.T, wanted
        )
        results += [
            (query_ids[start : start + step], vec_ids[columns], scores)
            for columns, scores in top_scores
        ]
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    typed_df = df.selectExpr(
        f"bigint({id_col}) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    return dedupe_by_id(typed_df, "id", "vector").filter(
        "forall(vector, x -> x IS NOT NULL)"
    )


def _compute_vector_stats(df: DataFrame) -> Row:
    """Return ``count``, ``width``, max norm (``longest``) and max absolute value (``largest``)."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return df.selectExpr(
        "count(*) AS count",
        "greatest(max(size(vector)), 0) AS width",
        f"greatest(max({norm}), 1D) AS longest",
        "greatest(double(max(array_max(vector))), -double(min(array_min(vector))), 0) AS largest",
    ).first()


def _downcast_vectors(df: DataFrame, max_abs: float) -> DataFrame:
    """Cast vectors to the smallest integer type that fits, to reduce the cost of replication."""
    int_type = next(
        (name for name, bits in _INTEGER_BITS.items() if max_abs < 2**bits), "bigint"
    )
    return df.withColumn("vector", F.col("vector").cast(f"array<{int_type}>"))


def rows_per_block(n_vectors: int, width: int, n_tasks: int) -> int:
    """Return how many rows fit in ``BLOCK_BYTES``; doubling the block size halves replication.

    A small table gets smaller blocks so that no task is left idle.
    """
    max_rows = BLOCK_BYTES // (8 * (width + 8)) or 1
    return min(max_rows, max(n_vectors // (2 * n_tasks), _SMALL_ROW_COUNT))


def build_block_pairs(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int | None, seed: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the queries and vectors replicated per block pair, along with the vector width."""
    data_df, query_df = _select_valid_vectors(vectors, "vec_id"), _select_valid_vectors(
        queries, "query_id"
    )
    data_stats = _compute_vector_stats(data_df)
    query_stats = _compute_vector_stats(query_df)
    data_df, query_df = _downcast_vectors(
        data_df, data_stats["largest"]
    ), _downcast_vectors(query_df, query_stats["largest"])
    n_vectors = data_stats["count"]
    width = max(data_stats["width"], query_stats["width"])
    sphere = _SphereTransform(width, data_stats["longest"])
    n_tasks = int(vectors.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    block_rows = block_rows or rows_per_block(n_vectors, width, n_tasks)

    n_pivots = min(math.isqrt(n_vectors), MAX_PIVOTS)
    sample = bounded_sample(
        data_df, n_vectors, n_pivots, F.xxhash64(F.lit(seed), "id")
    ).toArrow()
    pivots = (
        _nearest_neighbour_tour(sphere.points(sample["vector"]))
        if n_pivots
        else np.zeros((1, width + 1))
    )

    data_df = _assign_cells(data_df, sphere, pivots, None, k)
    candidates = (
        top_per_group(data_df, ["cell"], ["distance", "id"], k + 1)
        .select("vector")
        .toArrow()
    )
    query_df = _assign_cells(
        query_df, sphere, pivots, sphere.points(candidates["vector"]), k
    )
    data_cells, query_cells = (
        _Cells.of(df, len(pivots), block_rows) for df in (data_df, query_df)
    )

    query_df = _replicate_to_blocks(
        query_df,
        partial(sphere.points, are_queries=True),
        pivots,
        query_cells,
        data_cells,
    )
    data_df = _replicate_to_blocks(
        data_df, sphere.points, pivots, data_cells, query_cells
    )
    return (
        query_df.toDF("id", "vector", *_TILE_KEYS),
        data_df.toDF("id", "vector", *_TILE_KEYS[::-1]),
        width,
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as query_id, rank, vec_id and score.

    ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``, each with an integer ``vector``. A
    query never matches the vector with its own id, and ties go to the smaller ``vec_id``. Vectors
    that are null or contain a null are dropped, shorter ones are zero-padded, and scores are
    clamped to the 64-bit range. Null and duplicate ids are handled as in
    :func:`~gigatlas.llm.corpus.dedupe_by_id`, and the result is empty if either input is. ``seed``
    controls pivot sampling, and ``block_rows`` defaults to :func:`rows_per_block`. Both affect how
    much data is replicated, but never the result.
    """
    query_df, data_df, width = build_block_pairs(vectors, queries, k, block_rows, seed)

    def score_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return _block_top_k(query_block, data_block, width, wanted=k + 1)

    candidates_df = (
        query_df.groupBy(*_TILE_KEYS)
        .cogroup(data_df.groupBy(*_TILE_KEYS))
        .applyInArrow(score_block_pair, "query_id bigint, vec_id bigint, score bigint")
        .filter("query_id <> vec_id")
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
