"""Test helpers for building small inputs, running SQL statements and comparing tables."""

import threading
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gigatlas import schemas
from gigatlas.operators import cleaning
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.plans import sql
from gigatlas.settings import SPRING_2024

# Synthetic test data: a valid posting and a small taxonomy.
DEFAULT_POSTING = {
    "title": "Logo designer",
    "published_date": "2024-03-01 10:00:00+00:00",
    "is_hourly": True,
    "hourly_low": 20.0,
    "hourly_high": 40.0,
    "country": "Arland",
}
RULES = [
    (1, "fallback", "Design", ["design", "art"]),
    (2, "specific", "Data", ["data analy", " ml "]),
    (3, "specific", "Design", ["logo", "data analysis poster"]),
    (4, "fallback", "Software", ["developer", "c++"]),
]


def make_df(spark: SparkSession, rows: Iterable[tuple | dict], ddl: str) -> DataFrame:
    """Build a DataFrame from tuples in column order or from dicts. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_input_table(
    spark: SparkSession, name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return make_df(spark, rows, schemas.to_ddl(schemas.INPUT_TABLES[name]))


def make_raw_postings(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build one posting per dict of overrides, with default seq and link based on its position."""
    rows = [
        {
            "seq": seq,
            "link": f"link-{override.get('seq', seq)}",
            **DEFAULT_POSTING,
            **override,
        }
        for seq, override in enumerate(overrides, start=1)
    ]
    return make_input_table(spark, "postings", rows)


@cache
def small_taxonomy(spark: SparkSession) -> Taxonomy:
    return Taxonomy.from_rules(make_input_table(spark, "category_rules", RULES))


def make_clean_postings(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Clean and classify the output of :func:`make_raw_postings`, then truncate its lineage."""
    usable_df = cleaning.dedupe_and_parse_postings(
        make_raw_postings(spark, overrides)
    ).where("usable")
    classified_df = classify_titles(
        cleaning.derive_columns(usable_df, SPRING_2024), small_taxonomy(spark)
    )
    return spark.createDataFrame(classified_df.toArrow())


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps and all columns nullable."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    return table.cast(pa.schema(column_types))


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return _to_normalized_arrow(data).to_pylist()


def collect_by_key(data: DataFrame | pa.Table, *key: str) -> dict:
    """Collect rows into a dict indexed by the key columns. The key must be unique."""
    records = collect_records(data)
    by_key = {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in records
    }
    assert len(by_key) == len(records), f"{key} is not unique"
    return by_key


def column(df: DataFrame, name: str, order_by: str = "seq") -> list:
    return [
        row[name] for row in sorted(collect_records(df), key=lambda row: row[order_by])
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    unsortable_checks = (pa.types.is_floating, pa.types.is_nested)
    keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in unsortable_checks)
    ]
    return table.sort_by([(key, "ascending") for key in keys]) if keys else table


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Rows must differ in a non-float column."""
    actual_table = _sort_table(_to_normalized_arrow(actual))
    expected_table = _sort_table(_to_normalized_arrow(expected))
    assert (actual_table.schema.names, actual_table.num_rows) == (
        expected_table.schema.names,
        expected_table.num_rows,
    )
    for name in expected_table.schema.names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        assert actual_col.type.id == expected_col.type.id, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-9, err_msg=name
            )
        elif actual_col != expected_col:
            for i, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    actual_value == expected_value
                ), f"{name} in {expected_table.slice(i, 1).to_pylist()}"


def iter_plan_paths(df: DataFrame) -> Iterator[list]:
    """Run the query and yield ``[node, *ancestors]`` for each node in its executed plan."""
    df.toArrow()
    paths = [[df._jdf.queryExecution().executedPlan()]]
    while paths:
        node, *_ = path = paths.pop()
        yield path
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            children.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            children.append(node.plan())
        paths += [[child, *path] for child in children]


def _get_output_row_counts(df: DataFrame, node_type: str) -> list[int]:
    nodes = (node for node, *_ in iter_plan_paths(df) if node_type in node.nodeName())
    return [node.longMetric("numOutputRows").value() for node in nodes]


def get_max_join_output_rows(df: DataFrame) -> int:
    """Run the query and return the largest output row count of any join."""
    return max(_get_output_row_counts(df, "Join"))


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows read from Parquet files."""
    return sum(_get_output_row_counts(df, "Scan parquet"))


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the number of shuffle records written."""
    shuffles = (
        node for node, *_ in iter_plan_paths(df) if node.nodeName() == "Exchange"
    )
    return sum(node.longMetric("shuffleRecordsWritten").value() for node in shuffles)


class CachedSqlRunner:
    """Run the library's SQL statements on a data directory in DuckDB, caching each result."""

    def __init__(self, data_dir: str) -> None:
        self._database = duckdb.connect()
        for name in schemas.INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql_text: str) -> pa.Table:
        for name in sql.resolve_dependencies(sql_text):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS\n{sql.read_sql_file(name)}"
            )
        return self._database.sql(sql_text).to_arrow_table()
