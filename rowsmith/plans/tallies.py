"""Name-count labelling: ``name_tallies(name, count)``, both text.

A row is labelled ``High`` when its count text is exactly ``"5"`` and ``low`` otherwise. The
test is string equality: ``"05"``, ``" 5"``, ``"5.0"`` and ``"500"`` are all ``low``. A null count
cannot be labelled and fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import format_delimited_line
from rowsmith.functions.values import fail_unless, label_by_equality, signed_int_text
from rowsmith.sources import ParquetTables


def _require_count(name_tallies: DataFrame) -> DataFrame:
    return name_tallies.where(fail_unless(F.col("count").isNotNull(), "null count in name_tallies"))


def label_rows(name_tallies: DataFrame) -> DataFrame:
    """``(name, label)`` per row, repeats kept; fails on a null count."""
    return _require_count(name_tallies).select("name", label_by_equality("count").alias("label"))


def label_lines(name_tallies: DataFrame) -> DataFrame:
    """``name, High`` / ``name, low`` lines; a null name prints ``null``."""
    labelled = label_rows(name_tallies)
    return labelled.select(format_delimited_line("name", "label").alias("line"))


def label_counts(name_tallies: DataFrame) -> DataFrame:
    """Rows and distinct non-null names per label."""
    return label_rows(name_tallies).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("names")
    )


def count_value_profile(name_tallies: DataFrame) -> DataFrame:
    """Each distinct count text with its frequency, its label and the integer it reads as."""
    g = name_tallies.groupBy("count").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("count", "rows", label_by_equality("count").alias("label"), signed_int_text("count").alias("as_int"))


def run_label_by_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_rows(ParquetTables(spark, tables_dir)("name_tallies"))


def run_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_counts(ParquetTables(spark, tables_dir)("name_tallies"))


def run_count_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_value_profile(ParquetTables(spark, tables_dir)("name_tallies"))
