"""Loading landed datashare lines into a typed table, with quoted fields read as one value.

Unlike the plain ingest, which takes every field as it comes, this load knows what the fields mean. Lines
that don't fit go to a quarantine table as they landed, with the reason, and never stop the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import HEADER_FIRST_FIELD, MIN_FIELDS, field, split_quoted_fields, well_quoted
from rowsmith.functions.values import strict_amount, strict_date
from rowsmith.session import new_work_dir
from rowsmith.sinks import create_parquet_table
from rowsmith.sources import ParquetTables

LOADED = "loaded"
VALUES = ("id", "LOB", "BTN", "activity_date", "amount", "notes")
MAX_AMOUNT_DIGITS = 12


def type_lines(lines: DataFrame) -> DataFrame:
    """Every line but headers, once: its own columns, ``status`` and the typed values.

    ``status`` is ``loaded`` or the first reason against it: ``bad_quotes``, ``too_few_fields``, ``bad_date``
    or ``bad_amount``. All values of a line that is not loaded are null. An empty or missing date, amount
    or note is null and no reason; fields after the sixth are ignored.
    """
    once = lines.dropDuplicates(["source_file", "line_no"])
    split = once.withColumn("quoted", well_quoted("value")).withColumn("fields", F.when(F.col("quoted"), split_quoted_fields("value")))
    given = {name: F.nullif(field("fields", i), F.lit("")) for i, name in enumerate(VALUES[3:], 4)}
    few = F.size("fields") < MIN_FIELDS
    amount = F.when(given["amount"].rlike(rf"^-?[0-9]{{1,{MAX_AMOUNT_DIGITS}}}(\.|\z)"), strict_amount(given["amount"])).cast("decimal(14,2)")
    typed = split.where(~F.coalesce(F.col("quoted") & ~few & (field("fields", 1) == HEADER_FIRST_FIELD), F.lit(False)))
    typed = typed.withColumns({"activity_date": strict_date(given["activity_date"]), "amount": amount})
    status = (
        F.when(~F.col("quoted"), "bad_quotes").when(few, "too_few_fields")
        .when(given["activity_date"].isNotNull() & F.col("activity_date").isNull(), "bad_date")
        .when(given["amount"].isNotNull() & F.col("amount").isNull(), "bad_amount").otherwise(LOADED)
    )
    values = [field("fields", 1), field("fields", 2), field("fields", 3), F.col("activity_date"), F.col("amount"), given["notes"]]
    typed = typed.withColumn("status", status)
    return typed.select(*lines.columns, "status", *(F.when(F.col("status") == LOADED, v).alias(name) for name, v in zip(VALUES, values, strict=True)))


def load_typed_lines(lines: DataFrame, table: str, quarantine_table: str, location: str) -> DataFrame:
    """Write the loaded lines as the new catalog table ``table`` and the others, unchanged and with
    ``reason``, as ``quarantine_table``, both under ``location``.

    Lines are read and typed once; both tables are taken from that. Returns a row per line:
    ``(source_file, line_no, status)`` and the values.
    """
    spark = lines.sparkSession
    snapshot = new_work_dir(spark, "typed-lines")
    type_lines(lines).write.parquet(snapshot)
    typed = spark.read.parquet(snapshot)
    create_parquet_table(typed.where(F.col("status") == LOADED).select("source_file", "line_no", *VALUES), table, f"{location}/loaded")
    create_parquet_table(typed.where(F.col("status") != LOADED).select(*lines.columns, F.col("status").alias("reason")), quarantine_table, f"{location}/quarantine")
    return typed.select("source_file", "line_no", "status", *VALUES)


def run_job_typed_line_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = uuid.uuid4().hex[:12]
    lines = ParquetTables(spark, tables_dir)("datashare_lines")
    return load_typed_lines(lines, f"typed_lines_{run}", f"typed_lines_quarantine_{run}", new_work_dir(spark, "typed-line-load"))
