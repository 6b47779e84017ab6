"""Billing numbers and charges: statements, audits and repairs over landed lines and loaded records.

A *charge* is a data line whose fifth field is an amount of at most twelve digits before the point.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.functions.text import HEADER_FIRST_FIELD, field, with_line_parts
from rowsmith.functions.values import strict_date, strip_space, utc_date
from rowsmith.operators.sequences import with_position
from rowsmith.plans.datashare import data_lines
from rowsmith.session import new_work_dir
from rowsmith.sinks import create_parquet_table, rewrite_table
from rowsmith.sources import ParquetTables

# Charges further than this many interquartile ranges outside the quartiles are outliers.
OUTLIER_RANGES = 3
RETENTION_DAYS = 90


def charge_amount() -> Column:
    """The amount of a split line, null if its fifth field is not one."""
    text = field("fields", 5)
    return F.when(text.rlike(r"^-?[0-9]{1,12}(\.[0-9]{1,2})?\z"), text.try_cast("decimal(14,2)"))


def quartiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, q1, q3)``: the exact values at positions n/4 and 3n/4, rounded up, of each key's n sorted values.

    Equal values are counted first. Each key's values are then cut into parts of about a quarter of a percent
    of their size, at most some 30,000 for decimal(14,2), and only the parts that hold a quartile are sorted.
    """
    size = F.log10(F.abs(F.col(value)).cast("double") * 100 + 1)
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("part", (F.signum(F.col(value).cast("double")) * F.floor(size * 1000)).cast("int"))
    of_key, so_far = Window.partitionBy(key), Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy(key, "part").agg(F.sum("n").alias("held")).select(
        key, "part", "held", F.coalesce(F.sum("held").over(so_far), F.lit(0)).alias("before"), F.sum("held").over(of_key).alias("total"),
    )
    places = {"q1": F.expr("(total + 3) div 4"), "q3": F.expr("(3 * total + 3) div 4")}

    def holds(place: Column, before: Column, n: Column) -> Column:
        return (before < place) & (place <= before + n)

    needed = parts.where(holds(places["q1"], F.col("before"), F.col("held")) | holds(places["q3"], F.col("before"), F.col("held")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "part").orderBy(value)) - F.col("n")
    placed = counts.join(needed, [key, "part"]).withColumn("upto", upto)
    return placed.groupBy(key).agg(*(F.max(F.when(holds(place, F.col("upto"), F.col("n")), F.col(value))).alias(name) for name, place in places.items()))


def charge_outliers(lines: DataFrame, ranges: int = OUTLIER_RANGES) -> DataFrame:
    """Charges far below the first or above the third quartile of their line of business, with both quartiles.

    Case and surrounding white space of a line of business don't matter.
    """
    charges = data_lines(lines, "id", F.upper(strip_space("lob")).alias("lob"), F.col("btn").alias("BTN"), charge_amount().alias("amount")).where("amount is not null")
    usual = quartiles(charges, "lob", "amount")
    reach = (F.col("q3") - F.col("q1")) * ranges
    outside = (F.col("amount") < F.col("q1") - reach) | (F.col("amount") > F.col("q3") + reach)
    return charges.join(usual, "lob").where(outside).select("source_file", "line_no", "id", "lob", "BTN", "amount", "q1", "q3")


def monthly_statements(lines: DataFrame) -> DataFrame:
    """Charges per billing number and UTC month of landing, the part that belongs to earlier months, and the running total."""
    charges = data_lines(lines, F.col("btn").alias("BTN"), strict_date(field("fields", 4)).alias("active"), charge_amount().alias("amount"), F.trunc(utc_date("landed_at"), "month").alias("month"))
    monthly = charges.where("BTN <> '' and amount is not null").groupBy("BTN", "month").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(22,2)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("active") < F.col("month"), F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("back_dated"),
    )
    so_far = Window.partitionBy("BTN").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_total", F.sum("amount").over(so_far).cast("decimal(22,2)"))


def write_monthly_statements(lines: DataFrame, table: str, location: str) -> DataFrame:
    """Write ``monthly_statements`` as the new catalog table ``table`` at ``location``, and return it."""
    create_parquet_table(monthly_statements(lines), table, location)
    return lines.sparkSession.read.table(table)


def billing_history(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The service ids and lines of business seen under each billing number, in the order of their first date.

    Landed lines count from the UTC date of landing, records from their ingestion date. Rows without a readable
    date come first.
    """
    landed = with_line_parts(lines).where("data").select(F.col("btn").alias("BTN"), "id", F.col("lob").alias("LOB"), utc_date("landed_at").alias("date"), F.lit(True).alias("landed"))
    loaded = records.where(F.col("VGT_Datashare_ID") != HEADER_FIRST_FIELD).select("BTN", F.col("VGT_Datashare_ID").alias("id"), "LOB", strict_date("IngestionDate"), F.lit(False))
    seen = landed.union(loaded).where("BTN <> ''").groupBy("BTN", "id", "LOB").agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"), F.max("landed").alias("in_lines"), (~F.min("landed")).alias("in_records"),
    )
    placed = with_position(seen, "BTN", F.unix_date("first_seen"), ["first_seen", "id", "LOB"])
    return placed.select("BTN", "position", "id", "LOB", "first_seen", "last_seen", "in_lines", "in_records")


def repaired_records(records: DataFrame, lines: DataFrame) -> DataFrame:
    """``records`` with missing billing numbers filled in, and a ``status`` for each row.

    A blank billing number becomes the one that all other records and data lines of its service id name
    (``repaired``), and stays as it is if there is none (``unknown``) or several (``disputed``). Rows that have one are
    ``kept`` and take no part in any shuffle.
    """
    missing = F.coalesce(strip_space("BTN") == "", F.lit(True))
    named = records.select(F.col("VGT_Datashare_ID").alias("id"), "BTN").union(with_line_parts(lines).where("data").select("id", F.col("btn").alias("BTN"))).where(~missing)
    evidence = named.groupBy("id").agg(F.min("BTN").alias("least"), F.max("BTN").alias("most"))
    looked_up = records.where(missing).join(evidence, F.col("VGT_Datashare_ID") == F.col("id"), "left")
    status = F.when(F.col("least").isNull(), "unknown").when(F.col("least") == F.col("most"), "repaired").otherwise("disputed")
    filled = looked_up.withColumn("status", status).withColumn("BTN", F.when(F.col("status") == "repaired", F.col("least")).otherwise(F.col("BTN")))
    return records.where(~missing).withColumn("status", F.lit("kept")).union(filled.select(*records.columns, "status"))


def repair_table(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Replace the contents of the records table ``table`` by ``repaired_records``, all at once.

    Returns the repaired rows with their ``status``. A second run changes nothing.
    """
    outcome = new_work_dir(spark, "repaired-records")

    def repair(contents: DataFrame) -> DataFrame:
        repaired_records(contents, lines).write.parquet(outcome)
        return spark.read.parquet(outcome)

    rewrite_table(spark, table, repair)
    return spark.read.parquet(outcome)


def retention_report(records: DataFrame, as_of: Column | None = None, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Records per exact line of business, and how many are older than ``retention_days`` before ``as_of``.

    ``as_of`` is the latest ingestion date unless given. Records without a readable date never expire; loaded header
    rows are left out.
    """
    dated = records.where(F.col("VGT_Datashare_ID") != HEADER_FIRST_FIELD).select("LOB", strict_date("IngestionDate").alias("date"))
    days = dated.groupBy("LOB", "date").agg(F.count(F.lit(1)).alias("n"))
    if as_of is None:
        as_of = dated.agg(F.max("date")).scalar()
    aged = days.withColumn("old", F.coalesce(F.date_diff(as_of, F.col("date")) > retention_days, F.lit(False)))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return aged.groupBy("LOB").agg(
        F.sum("n").alias("rows"), total(F.col("old")).alias("expired"), total(F.col("date").isNull()).alias("undated"), F.min("date").alias("oldest"),
    )


def run_charge_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charge_outliers(ParquetTables(spark, tables_dir)("datashare_lines"))


def run_job_monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"monthly_statements_{uuid.uuid4().hex[:12]}"
    return write_monthly_statements(ParquetTables(spark, tables_dir)("datashare_lines"), table, new_work_dir(spark, "monthly-statements"))


def run_datashare_btn_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ParquetTables(spark, tables_dir)
    return billing_history(t("datashare_lines"), t("datashare_records"))


def run_records_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_report(ParquetTables(spark, tables_dir)("datashare_records"))
