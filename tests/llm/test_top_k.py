import math

import numpy as np
import pytest

from gigatlas.llm import jobs, sql, top_k
from tests.llm.corpora import run_duckdb_query
from tests.support import assert_same_rows, column, make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
INT64_MAX = 2**63 - 1


def top_k_reference(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: max(
                min(sum(map(int.__mul__, vectors[query_id], vector)), INT64_MAX),
                -INT64_MAX,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def select_queries(vectors, condition="true"):
    return vectors.filter(condition).withColumnRenamed("vec_id", "query_id")


def test_job_matches_sql_and_brute_force_references(spark, data_dir):
    expected_sql = run_duckdb_query(
        sql.statement("nearest_embeddings"), data_dir, "embeddings"
    )
    actual = jobs.nearest_embeddings(spark, data_dir).toArrow()
    assert_same_rows(actual, expected_sql)
    rows = jobs.read_table(spark, data_dir, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in rows}
    expected_brute_force = top_k_reference(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(
        expected_brute_force
    )


@pytest.fixture(scope="module")
def clustered():
    """Return tightly clustered vectors keyed by ID, a third of which are identical."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 12))
    centroids *= 200 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(8, size=1_500)] + rng.normal(0, 3, (1_500, 12))
    ).round()
    points[::3] = points[0]
    return dict(enumerate(points.astype(int).tolist()))


def test_pruned_search_is_exact_with_heavily_duplicated_vector(spark, clustered):
    vectors = make_df(spark, clustered.items(), VECTORS_SCHEMA)
    queries = select_queries(vectors, "vec_id % 5 = 0")
    actual = top_k.top_inner_products(vectors, queries, k=5, block_rows=40).collect()
    assert sorted(map(tuple, actual)) == top_k_reference(
        clustered, range(0, 1_500, 5), 5
    )


def test_rows_are_replicated_only_to_nearby_blocks_of_bounded_size(spark, clustered):
    vectors = make_df(spark, clustered.items(), VECTORS_SCHEMA)
    _, replicated_df, _ = top_k.build_block_pairs(
        vectors, select_queries(vectors), k=5, block_rows=50, seed=1
    )
    sizes = [
        row["count"]
        for row in replicated_df.groupBy("query_block", "data_block").count().collect()
    ]
    assert sum(sizes) < 0.4 * 1_500 * 30
    assert max(sizes) < 2 * 50
    assert dict(replicated_df.dtypes)["vector"] == "array<smallint>"


@pytest.mark.parametrize("width", [1, 64, 4_096])
def test_block_size_grows_with_row_count_up_to_memory_limit(width):
    sizes = [
        top_k.rows_per_block(10**exponent, width, n_tasks=200) for exponent in range(13)
    ]
    assert sizes == sorted(sizes)
    assert top_k.BLOCK_BYTES / 10 < 8 * width * sizes[-1] <= top_k.BLOCK_BYTES


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [3, 4],
        2: [0, 0],
        3: [],
        4: [-5],
        5: [3, 4],
        6: [1, 2, 90],
        7: [2**62, 2**40],
    }
    rows = [
        *valid_vectors.items(),
        (5, [3, 4]),
        (8, None),
        (9, [1, None]),
        (None, [9, 9]),
    ]
    vectors = make_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS cell", "0 AS score"
    )
    for k in (2, 10):
        actual = top_k.top_inner_products(vectors, select_queries(vectors), k).collect()
        assert sorted(map(tuple, actual)) == top_k_reference(
            valid_vectors, valid_vectors, k
        )


@pytest.mark.parametrize("bits", [24, 53])
def test_scores_remain_exact_beyond_float_precision(spark, bits):
    boundary_vectors = {
        1: [1, 1],
        2: [2**bits, 0],
        3: [2**bits, 1],
        4: [-(2**bits), -1],
        5: [-(2**bits), 0],
    }
    vectors = make_df(spark, boundary_vectors.items(), VECTORS_SCHEMA)
    actual = top_k.top_inner_products(
        vectors, select_queries(vectors, "vec_id = 1"), k=4
    ).collect()
    assert sorted(map(tuple, actual)) == top_k_reference(boundary_vectors, [1], 4)


@pytest.mark.parametrize(
    ("candidates", "asked"), [("false", "true"), ("true", "false")]
)
def test_empty_candidates_or_queries_return_no_rows(spark, candidates, asked):
    vectors = make_df(spark, [(1, [1, 2])], VECTORS_SCHEMA)
    actual = top_k.top_inner_products(
        vectors.filter(candidates), select_queries(vectors, asked), k=5
    )
    assert actual.collect() == []


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    embeddings_df = make_df(
        spark, enumerate(embeddings), "seq bigint, embedding array<float>"
    )
    quantised_df = embeddings_df.withColumn("vector", top_k.quantise("embedding", 256))
    assert column(quantised_df, "vector") == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]
