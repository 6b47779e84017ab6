"""What players are owed: the pay sheet, the budget per team, and the tables these jobs rest on.

A city, team or payment counts only where all rows that could give it agree. Repeated rows of any table
therefore change nothing, and a dispute shows as a missing value instead of as an arbitrary pick.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.values import lenient_amount, normalize_name
from rowsmith.operators.crowding import crowded
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.session import new_work_dir
from rowsmith.sinks import create_parquet_table
from rowsmith.sources import ParquetTables

PLAYER = ("name", "age", "phone", "category")
PAID = (*PLAYER, "city", "payment")


def agreed(value: Column | str) -> Column:
    """Aggregate: the value that all rows of a group share; null if they differ or any has none."""
    return F.when((F.count(value) == F.count(F.lit(1))) & (F.min(value) == F.max(value)), F.min(value))


def agreed_places(player_teams: DataFrame) -> DataFrame:
    """``(phone, city, team)``: one row per phone with the city and the team on which its rows agree."""
    return player_teams.groupBy("phone").agg(agreed("city").alias("city"), agreed("team").alias("team"))


def agreed_payments(payment_categories: DataFrame) -> DataFrame:
    """``(category, payment)``: one row per category with the amount on which its rows agree."""
    amounts = payment_categories.select(F.col("Category").alias("category"), lenient_amount("Basepayment").alias("amount"))
    return broadcast_if_small(amounts.groupBy("category").agg(agreed("amount").alias("payment")))


def pay_sheet(players: DataFrame, player_teams: DataFrame, payment_categories: DataFrame) -> DataFrame:
    """Every distinct player with ``city`` and ``payment``, and whether both are known (``complete``)."""
    paid = players.select(*PLAYER).distinct().join(agreed_payments(payment_categories), "category", "left")
    placed = paid.join(agreed_places(player_teams).select("phone", "city"), "phone", "left")
    return placed.select(*PAID, (F.col("city").isNotNull() & F.col("payment").isNotNull()).alias("complete"))


def write_pay_sheet(sheet: DataFrame, table: str, held_back_table: str, location: str) -> DataFrame:
    """Write the complete rows of ``pay_sheet`` as the new catalog table ``table`` and the others as
    ``held_back_table``, in one pass, and return all of them. Either table may be empty."""
    spark = sheet.sparkSession
    sheet.write.mode("errorifexists").partitionBy("complete").parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sheet.select(*PAID).schema)
    for name, complete in ((table, "true"), (held_back_table, "false")):
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}/complete={complete}'")
    held_back = spark.read.table(held_back_table).withColumn("complete", F.lit(False))
    return spark.read.table(table).withColumn("complete", F.lit(True)).union(held_back)


def _owed_by_place(players: DataFrame, player_teams: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per phone with its players, those without a known payment, what they are owed, and the city and team."""
    counted = players.select(*PLAYER).distinct().groupBy("phone", "category").agg(F.count(F.lit(1)).alias("n"))
    priced = counted.join(payments, "category", "left")
    per_phone = priced.groupBy("phone").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("payment").isNull(), F.col("n")).otherwise(0)).alias("unpriced"), F.sum(F.col("payment") * F.col("n")).cast("decimal(22,2)").alias("owed"),
    )
    return per_phone.join(agreed_places(player_teams), "phone", "left")


def team_budget(players: DataFrame, player_teams: DataFrame, payment_categories: DataFrame) -> DataFrame:
    """Players, players without a known payment, and payments owed, by team, by city and in total.

    ``level`` tells a subtotal from a group without a known city or team. Both large tables are dealt out by phone once,
    for every step up to the join. Rows of crowded phones are not: their players are counted per phone and category
    before any join, so neither a shared phone nor a large category is gathered in one task. No players give no rows.
    """
    payments = agreed_payments(payment_categories)
    many = crowded(players.select("phone").union(player_teams.select("phone")), "phone")
    few = _owed_by_place(players.where(~many).repartition("phone"), player_teams.where(~many).repartition("phone"), payments)
    placed = few.union(_owed_by_place(players.where(many), player_teams.where(many), payments))
    level = F.element_at(F.array(F.lit("team"), F.lit("city"), F.lit("all")), F.bit_count(F.grouping_id()) + 1)
    return placed.rollup("city", "team").agg(
        level.alias("level"), F.sum("n").alias("players"), F.sum("unpriced").alias("unpriced"), F.coalesce(F.sum("owed"), F.lit(0)).cast("decimal(22,2)").alias("budget"),
    ).select("level", "city", "team", "players", "unpriced", "budget")


def cleaned_roster(players: DataFrame) -> DataFrame:
    """One row per player: rows that differ at most in the name's case and white space are one.

    ``name`` is one of the names as typed, ``copies`` the number of rows merged. A null name stays apart from all others.
    """
    same = players.groupBy(normalize_name("name").alias("normalized_name"), "age", "phone", "category")
    return same.agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("copies")).select("normalized_name", *PLAYER, "copies")


def resolved_team_rows(player_teams: DataFrame) -> DataFrame:
    """The phone directory with one row for each phone whose rows agree on the city, or on having none.

    Rows of other phones stay as they are, repeats included, so that a strict lookup still fails on them.
    """
    n_cities = F.count_if(F.col("city").isNotNull())
    same = (n_cities == 0) | agreed("city").isNotNull()
    phones = player_teams.groupBy("phone").agg(same.alias("same"), F.min("city").alias("city"), F.min("team").alias("team"))
    disputed = phones.where(~F.col("same")).select(F.col("phone").alias("disputed"))
    left = player_teams.join(disputed, F.col("phone").eqNullSafe(F.col("disputed")), "left_semi")
    return phones.where("same").select("phone", "city", "team").union(left.select("phone", "city", "team"))


def _written(df: DataFrame, label: str) -> DataFrame:
    table = f"{label}_{uuid.uuid4().hex[:12]}"
    create_parquet_table(df, table, new_work_dir(df.sparkSession, label))
    return df.sparkSession.read.table(table)


def run_job_pay_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, run = ParquetTables(spark, tables_dir), uuid.uuid4().hex[:12]
    sheet = pay_sheet(t("players"), t("player_teams"), t("payment_categories"))
    return write_pay_sheet(sheet, f"pay_sheet_{run}", f"pay_sheet_held_back_{run}", new_work_dir(spark, "pay-sheet"))


def run_job_team_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ParquetTables(spark, tables_dir)
    return _written(team_budget(t("players"), t("player_teams"), t("payment_categories")), "team_budget")


def run_job_roster_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(cleaned_roster(ParquetTables(spark, tables_dir)("players")), "cleaned_roster")


def run_team_row_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_team_rows(ParquetTables(spark, tables_dir)("player_teams"))
