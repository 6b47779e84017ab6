"""Reading tables, Parquet folders and text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ParquetTables:
    """Tables stored as ``<base_dir>/<name>.parquet``, read lazily by name.

    Reading through Spark keeps column pruning and filter pushdown down to the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Every row and column of a catalog table, or of a Parquet path when given one."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.read.table(name_or_path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``, in column ``value``.

    Header and blank lines are ordinary rows; nothing is parsed, quoted or trimmed.
    """
    return spark.read.text(path)


def inline_keyed_source(spark: SparkSession, pairs: Iterable[tuple], value_type: T.DataType = T.StringType()) -> DataFrame:
    """A small keyed dataset from literal ``(key, value)`` pairs; keys may repeat."""
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", value_type)])
    return spark.createDataFrame(list(pairs), schema)


__all__ = ["ParquetTables", "inline_keyed_source", "scan_table", "scan_text_lines"]
