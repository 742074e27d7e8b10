"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gigatlas import schemas
from gigatlas.sources import folders
from gigatlas.sources.scrapes import read_postings_csv


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate it against its declared schema.

    If it doesn't exist, fall back to ``postings.csv`` for raw postings, or to ``<name>.json``
    (JSON Lines) for manually maintained tables.
    """
    path = f"{data_dir}/{name}"
    schema = schemas.INPUT_TABLES[name]
    if folders.exists(spark, f"{path}.parquet"):
        return schemas.conform_to_schema(
            spark.read.parquet(f"{path}.parquet"), schema, name
        )
    if name == "postings" and folders.exists(spark, f"{path}.csv"):
        return read_postings_csv(spark, f"{path}.csv")
    if name != "postings" and folders.exists(spark, f"{path}.json"):
        return spark.read.json(f"{path}.json", schemas.to_ddl(schema), mode="FAILFAST")
    raise FileNotFoundError(f"input table {name} not found at {path}.parquet")
