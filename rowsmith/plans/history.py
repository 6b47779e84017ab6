"""How services changed over time, from the landed lines and the records loaded before.

A *sighting* of a service id is a data line or a record that names its line of business and billing
number. Copies of a line or a record are next to each other in time order and say the same, so they
change nothing and need not be removed first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.functions.text import HEADER_FIRST_FIELD, with_line_parts
from rowsmith.functions.values import strict_date, strip_space, utc_date
from rowsmith.operators.sequences import with_previous
from rowsmith.session import new_work_dir
from rowsmith.sinks import create_parquet_table
from rowsmith.sources import ParquetTables

# A line of business that says nothing.
NO_LOB = "N/A"


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / 3_600_000_000)


def sightings(records: DataFrame, lines: DataFrame) -> DataFrame:
    """``(id, LOB, BTN, time)`` of every record and data line, with the columns that break ties in time.

    A record counts from midnight UTC of its ingestion date. Without a readable date its time is null, which
    comes first. Records come before lines of the same time.
    """
    loaded = records.where(F.col("VGT_Datashare_ID") != HEADER_FIRST_FIELD).select(
        F.col("VGT_Datashare_ID").alias("id"), "LOB", "BTN", F.timestamp_seconds(F.unix_date(strict_date("IngestionDate")).cast("long") * 86400).alias("time"),
        F.lit(0).alias("landed"), F.col("LOB").alias("by_text"), F.col("BTN").alias("by_next"), F.lit(0).cast("long").alias("by_number"),
    )
    landed = with_line_parts(lines).where("data").select(
        "id", F.col("lob").alias("LOB"), F.col("btn").alias("BTN"), F.col("landed_at").alias("time"),
        F.lit(1).alias("landed"), F.col("source_file").alias("by_text"), F.lit("").alias("by_next"), F.col("line_no").alias("by_number"),
    )
    return loaded.union(landed)


def service_versions(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Which line of business and billing number each service id had, from when to when.

    A version is a longest run of sightings that agree on both. It ends where the next one begins; the last is
    current and has no end. Only the first sighting of each version is numbered, so an id's many
    resends never meet in one task.
    """
    seen = with_previous(sightings(records, lines), "id", _hour(F.col("time")), ["time", "landed", "by_text", "by_next", "by_number"], ["LOB", "BTN"])
    same = F.col("previous").isNotNull() & F.col("LOB").eqNullSafe(F.col("previous.LOB")) & F.col("BTN").eqNullSafe(F.col("previous.BTN"))
    order = Window.partitionBy("id").orderBy("time", "landed", "by_text", "by_next", "by_number")
    return seen.where(~same).select(
        "id", F.row_number().over(order).cast("long").alias("version"), "LOB", "BTN", F.col("time").alias("valid_from"),
        F.lead("time").over(order).alias("valid_to"), F.lead(F.lit(True)).over(order).isNull().alias("current"),
    )


def service_history(records: DataFrame, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Write ``service_versions`` as the new catalog table ``table`` at ``location``, and return it."""
    create_parquet_table(service_versions(records, lines), table, location)
    return records.sparkSession.read.table(table)


def lob_moves(lines: DataFrame) -> DataFrame:
    """Moves of service ids from one line of business to another, by UTC month of the later line.

    Case and surrounding white space of a line of business don't matter. Lines that name none are passed over,
    so a move can have such lines in between.
    """
    lob = F.upper(strip_space("lob"))
    named = with_line_parts(lines).where("data").select("id", lob.alias("to_lob"), "landed_at", "source_file", "line_no").where(~F.col("to_lob").isin("", NO_LOB))
    moved = with_previous(named, "id", _hour(F.col("landed_at")), ["landed_at", "source_file", "line_no"], ["to_lob"]).where("previous.to_lob != to_lob")
    month = F.trunc(utc_date("landed_at"), "month").alias("month")
    return moved.groupBy(month, F.col("previous.to_lob").alias("from_lob"), "to_lob").agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("id").alias("ids"))


def run_job_service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ParquetTables(spark, tables_dir)
    name = f"service_history_{uuid.uuid4().hex[:12]}"
    return service_history(t("datashare_records"), t("datashare_lines"), name, new_work_dir(spark, "service-history"))


def run_lob_moves_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lob_moves(ParquetTables(spark, tables_dir)("datashare_lines"))
