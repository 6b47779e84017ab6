"""Plan shape of the jobs, and the Python row hook against its built-in equivalent."""

from __future__ import annotations

import re
from collections import Counter

from helpers import bag, plan
from pyspark.sql import functions as F
from rowsmith.operators.udf import flat_map_columns, flat_map_rows
from rowsmith.plans import datashare
from rowsmith.plans.datashare import run_lob_record_counts
from rowsmith.plans.roster import  player_name_tokens
from rowsmith.plans.tallies import label_lines
from rowsmith.sources import ParquetTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapCoGroupsInPandas", "PythonUDF")


def tables(spark, data_root):
    return ParquetTables(spark, f"{data_root}/sf0.001")


def test_scans_read_only_needed_columns(spark, data_root):
    t = tables(spark, data_root)
    text = plan(label_lines(t("name_tallies")))
    assert "ReadSchema: struct<name:string,count:string>" in text
    text = plan(run_lob_record_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,value:string>" in text


def test_name_tokens_python_hook_equals_builtin(spark, data_root):
    players = tables(spark, data_root)("players")
    python_side = bag(player_name_tokens(players))

    def tokens(df):
        words = F.split(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""), r"(?U)\s+")
        usable = F.when(F.col("name").isNull() | (F.regexp_replace(F.col("name"), r"(?U)\s", "") == ""), F.array()).otherwise(words)
        return F.transform(usable, lambda w, i: F.struct(F.col("phone"), F.col("category"), i.alias("position"), w.alias("token")))

    builtin = flat_map_columns(players, tokens)
    assert bag(builtin) == python_side
    assert sum(python_side.values()) > players.count()


def test_flat_map_rows_may_emit_zero_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    out = flat_map_rows(df, lambda row: [(row["x"], k) for k in range(row["x"] - 1)], "x int, k int")
    assert bag(out) == Counter({(2, 0): 1, (3, 0): 1, (3, 1): 1})


def test_reports_shuffle_fields_not_raw_lines(spark, data_root):
    t = ParquetTables(spark, f"{data_root}/sf0.001")
    lines, records = t("datashare_lines"), t("datashare_records")
    reports = [datashare.lob_record_counts(lines), datashare.btn_amount_totals(lines), datashare.btn_multi_id(lines),
               datashare.ingest_file_reconciliation(lines), datashare.late_line_report(lines), datashare.file_landing_lag(lines),
               datashare.line_id_conflicts(lines), datashare.ingest_delta_ids(lines, records)]
    for report in reports:
        keys = [line for line in plan(report).splitlines() if "HashAggregate(keys=" in line or "Exchange hashpartitioning" in line]
        assert keys and not [line for line in keys if re.search(r"\bvalue#", line.split("functions=")[0])]
