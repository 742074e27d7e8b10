"""Shared helpers for combining, reshaping and aggregating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.settings import ALL_VALUES

Levels = Mapping[str, Sequence[str]]

# Market aggregation levels and their grouping columns.
MARKET_LEVELS: Levels = {
    "market": (),
    "category": ("category",),
    "country": ("country",),
    "pair": ("category", "country"),
}


def with_sql_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into exactly one row."""
    unioned = union_by_name(dfs)
    return unioned.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in unioned.columns)
    )


def aggregate_to_rows(
    rows: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all rows in one pass, and return one labelled row for each set of aggregates."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for key, exprs in aggregates.items()
    ]
    return rows.agg(F.array(*structs).alias("results")).select(F.inline("results"))


def global_aggregate(aggregate: Column) -> Column:
    """Aggregate over an unpartitioned window. Use only on small data, e.g. one row per day."""
    return aggregate.over(Window.partitionBy())


def arg_max(column: str, measure: str) -> Column:
    """Aggregate to the ``column`` value with the highest measure; ties use code point order."""
    return F.min_by(column, F.struct(-F.col(measure), column))


def arg_min(column: str, measure: str) -> Column:
    """Aggregate to the ``column`` value with the lowest measure; ties use code point order."""
    return F.min_by(column, F.struct(measure, column))


def aggregate_levels(
    rows: DataFrame,
    levels: Levels,
    level_col: str,
    common_keys: Sequence[str],
    *measures: Column,
) -> DataFrame:
    """Aggregate at several levels in one pass using grouping sets.

    ``level_col`` identifies each row's level, and dimensions rolled up at that level are set to
    ``*``. Every level also groups by ``common_keys``.
    """
    dimensions = list(dict.fromkeys(name for keys in levels.values() for name in keys))
    grouping_sets = [[*common_keys, *keys] for keys in levels.values()]
    grouped = rows.groupingSets(grouping_sets, *common_keys, *dimensions)
    level_by_id = []
    for level, keys in levels.items():
        rolled_up = [name not in keys for name in reversed(dimensions)]
        level_by_id += [
            F.lit(sum(flag << bit for bit, flag in enumerate(rolled_up))),
            F.lit(level),
        ]
    level = F.create_map(*level_by_id)[F.grouping_id().cast("int")]
    return grouped.agg(level.alias(level_col), *measures).fillna(ALL_VALUES, dimensions)
