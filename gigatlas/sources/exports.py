"""Result writers. Each overwrites any previous export and returns a DataFrame over the output."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gigatlas.sources import folders, scratch

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_log = logging.getLogger(__name__)

# RFC 4180 quoting, untrimmed fields and UTC timestamps with microsecond precision.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@contextmanager
def _stage_before_overwrite(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the rows in their original order, staged in scratch storage if ``path`` exists.

    Spark clears the target folder before computing any rows, so without staging, a failed
    computation would destroy the previous export.
    """
    if not folders.exists(rows.sparkSession, path):
        yield rows
        return
    with scratch.scope(rows.sparkSession):
        indexed_df = rows.selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS place"
        )
        yield scratch.materialise(indexed_df, "export").orderBy("place").select("row.*")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`export_csv`."""
    # By default Spark also reads "" as null. Use a random null sentinel that will not match any
    # value, so only unquoted empty fields are read as null.
    reader = spark.read.options(**_CSV_DIALECT)
    return reader.csv(path, schema, multiLine=True, nullValue=uuid.uuid4().hex)


def export_csv(rows: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write CSV with a header, encoding nulls as empty fields and empty strings as ``""``."""
    with _stage_before_overwrite(rows, path) as staged_df:
        staged_df.write.options(**_CSV_DIALECT).csv(
            path, mode="overwrite", compression=compression
        )
    _log.info("wrote %s", path)
    return read_csv(rows.sparkSession, path, rows.schema)


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row, including null fields."""
    with _stage_before_overwrite(rows, path) as staged_df:
        staged_df.write.option("timeZone", "UTC").json(
            path, mode="overwrite", ignoreNullFields=False
        )
    _log.info("wrote %s", path)
    return rows.sparkSession.read.json(path, rows.schema, mode="FAILFAST")


def export_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, int | bool] | None = None,
) -> DataFrame:
    """Write Parquet with a ``_SUCCESS`` marker so readers can check that the write completed."""
    writer = rows.write.option(SUCCESS_MARKER_SETTING, True).option(
        "partitionOverwriteMode", "static"
    )
    writer = writer.option("compression", scratch.COMPRESSION).options(
        **(options or {})
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    _log.info("wrote %s", path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )
