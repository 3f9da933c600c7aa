"""Typed scans of the landed Parquet tables.

A table lives at ``<source_dir>/<name>.parquet`` (a file or a directory of
part files). Every read declares its schema, so nothing is inferred and the
column set is fixed before Catalyst prunes it.
"""

from pyspark.sql import DataFrame, SparkSession

from flowmart import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor for the raw tables under one directory: ``Tables(spark, d).bridge_events``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.RAW:
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
