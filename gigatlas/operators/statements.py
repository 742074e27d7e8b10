"""Validate and run user-supplied read-only SQL."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The two kinds of plan node that can have side effects: Java reflection and script transforms.
_UNSAFE_NODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransform\w*)"'
)
# Match only at the very start: Spark's nested comments could hide the real first keyword.
_DESCRIBE_OR_SHOW_PATTERN = re.compile(r"(?ai)(DESC|DESCRIBE|SHOW)\s")
_EXPLAIN_PATTERN = re.compile(r"(?ai)EXPLAIN\s+((EXTENDED|FORMATTED|COST|CODEGEN)\s+)?")
_NESTED_TYPES = ("array", "map", "struct")


class InvalidStatementError(ValueError):
    """Raised when a statement is not a single valid read-only query."""


def _run_parameterised(
    spark: SparkSession, query: str, parameters: Mapping[str, object] | None
) -> DataFrame:
    try:
        return spark.sql(query, dict(parameters or {}))
    except ParseException as error:
        raise InvalidStatementError(
            f"not a single read-only query: {error.getMessage()}"
        ) from error
    except AnalysisException as error:
        raise InvalidStatementError(error.getMessage()) from error


def run_read_only(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a read-only query. Each ``:name`` parameter is bound, never interpolated as text.

    Spark executes commands eagerly, but its grammar allows only queries to start with a
    parenthesis. Wrapping the statement in parentheses makes any write, alter, drop or set command
    fail to parse. This protects the tables; read access is left to the cluster's access control.

    ``DESCRIBE``, ``SHOW`` and ``EXPLAIN`` of a read-only query are also allowed.
    """
    query = statement.strip().rstrip(";")
    if _DESCRIBE_OR_SHOW_PATTERN.match(query):
        return _run_parameterised(spark, query, parameters)
    explain_prefix = match[0] if (match := _EXPLAIN_PATTERN.match(query)) else ""
    wrapped_query = f"(\n{query.removeprefix(explain_prefix)}\n)"
    df = _run_parameterised(spark, wrapped_query, parameters)
    if _UNSAFE_NODE_PATTERN.search(df._jdf.queryExecution().analyzed().toJSON()):
        raise InvalidStatementError(
            "a read-only query may not call Java methods or run scripts"
        )
    return (
        _run_parameterised(spark, explain_prefix + wrapped_query, parameters)
        if explain_prefix
        else df
    )


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Serialise nested columns as JSON and suffix duplicate column names for CSV export."""
    names: list[str] = []
    for position, name in enumerate(df.columns, start=1):
        names.append(
            f"{name}_{position}" if name.lower() in map(str.lower, names) else name
        )
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    casts = {
        name: F.to_json(name)
        for name, dtype in positional_df.dtypes
        if dtype.startswith(_NESTED_TYPES)
    }
    casts |= {
        name: F.expr("string(NULL)")
        for name, dtype in positional_df.dtypes
        if dtype == "void"
    }
    return positional_df.withColumns(casts).toDF(*names)
