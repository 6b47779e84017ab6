"""Streaming jobs: restart from the checkpoint, late rows, copies across files, idempotent replays."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from collections import Counter

import pytest
from compare import _norm
from helpers import bag
from pyspark.sql import functions as F

from rowsmith.functions import field, strict_amount, strict_date, utc_hour_start
from rowsmith.plans import datashare
from rowsmith.sinks import create_parquet_table, table_location
from rowsmith.sinks import batches
from rowsmith.sinks.batches import publish_once, read_published
from rowsmith.sources import ParquetTables
from rowsmith.streaming import datashare as streams


def norm(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture()
def landing(spark, data_root, scratch):
    """sf0.001 lines cut into four files landing in shuffled order, with some rows copied into a
    later file so that copies and late rows cross micro-batches."""
    lines = ParquetTables(spark, f"{data_root}/sf0.001")("datashare_lines")
    parts = lines.randomSplit([1.0, 1.0, 1.0, 1.0], seed=5)
    parts[3] = parts[3].unionByName(parts[0].limit(40))
    folder = f"{scratch}/landing"
    return lines, parts, folder


def land(parts, folder, upto):
    for i in range(upto):
        parts[i].coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")


def stream(spark, folder):
    return streams.read_lines_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_daily_amounts_restart(spark, landing, scratch):
    lines, parts, folder = landing
    state = f"{scratch}/state"
    land(parts, folder, 2)
    run(streams.start_activity_daily_amounts(stream(spark, folder), state))
    land(parts, folder, 4)
    run(streams.start_activity_daily_amounts(stream(spark, folder), state))
    got = norm(streams.activity_daily_amounts(spark, state))
    d = datashare.data_lines(
        lines, strict_date(field("fields", 4)).alias("activity_date"), "lob", strict_amount(field("fields", 5)).alias("amount")
    ).where("activity_date IS NOT NULL AND amount IS NOT NULL")
    want = norm(d.groupBy("activity_date", "lob").agg(F.count(F.lit(1)), F.sum("amount").cast("decimal(22,2)")))
    assert got == want


def test_first_arrival_and_hourly_counts(spark, landing, scratch):
    lines, parts, folder = landing
    land(parts, folder, 4)
    state = f"{scratch}/state"
    run(streams.start_first_arrival_ids(stream(spark, folder), state))
    run(streams.start_lob_hourly_counts(stream(spark, folder), state))
    d = datashare.data_lines(lines, "id", "lob", "btn", "landed_at")
    first = d.groupBy("id").agg(F.min(F.struct("landed_at", "source_file", "line_no", "lob", "btn")).alias("f")).select(
        "id", "f.source_file", "f.line_no", "f.landed_at", "f.lob", "f.btn"
    )
    assert norm(streams.first_arrival_ids(spark, state)) == norm(first)
    hourly = d.groupBy(utc_hour_start("landed_at").alias("w"), "lob").agg(F.count(F.lit(1)), F.count_distinct("id"))
    assert norm(streams.lob_hourly_counts(spark, state)) == norm(hourly)


def test_publish_once_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int").repartition(2)
    for _ in range(3):
        publish_once(df, f"{scratch}/state", "b000000000007", f"{scratch}/out")
    assert bag(read_published(spark, f"{scratch}/out", "x int"), "x") == Counter({1: 1, 2: 1})


def test_watermarked_counts_write_finished_windows(spark, landing, scratch):
    lines, parts, folder = landing
    land(parts, folder, 4)
    out = f"{scratch}/windows"
    run(streams.start_lob_counts_watermarked(stream(spark, folder), out, f"{scratch}/state"))
    got = spark.read.schema("window_start timestamp, lob string, lines bigint").parquet(out)
    hours = datashare.data_lines(lines, "lob", "landed_at").groupBy(utc_hour_start("landed_at").alias("window_start"), "lob").count()
    assert got.count() > 0
    assert got.join(hours, ["window_start", "lob"]).where("lines <= count").count() == got.count()
    assert got.groupBy("window_start", "lob").count().where("count > 1").count() == 0


def test_publish_recovers_from_a_crash_between_moves(spark, scratch, monkeypatch):

    df = spark.createDataFrame([(i,) for i in range(6)], "x int").repartition(3)
    real_move = batches.move_parts
    calls = {"n": 0}

    def move_one_then_crash(spark_, staged, target_dir, tag):
        fs, p = batches._fs(spark_, staged)
        first = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-"))[0]
        jvm = spark_.sparkContext._jvm
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target_dir))
        fs.rename(jvm.org.apache.hadoop.fs.Path(f"{staged}/{first}"), jvm.org.apache.hadoop.fs.Path(f"{target_dir}/part-{tag}-{first[5:]}"))
        calls["n"] += 1
        raise RuntimeError("stopped while publishing")

    monkeypatch.setattr(batches, "move_parts", move_one_then_crash)
    with pytest.raises(RuntimeError):
        batches.publish_once(df, f"{scratch}/state", "b000000000001", f"{scratch}/out")
    monkeypatch.setattr(batches, "move_parts", real_move)
    assert 0 < read_published(spark, f"{scratch}/out", "x int").count() < 6
    batches.publish_once(df, f"{scratch}/state", "b000000000001", f"{scratch}/out")
    batches.publish_once(df, f"{scratch}/state", "b000000000001", f"{scratch}/out")
    assert bag(read_published(spark, f"{scratch}/out", "x int"), "x") == Counter({i: 1 for i in range(6)})
    assert calls["n"] == 1


def test_watermark_drops_rows_later_than_the_allowance(spark, scratch):
    t0 = dt.datetime(2026, 1, 1, 0, 10)
    schema = "source_file string, line_no bigint, value string, landed_at timestamp"
    first = [("f1", 1, "A,WIRELESS,1", t0), ("f1", 2, "B,WIRELESS,2", t0 + dt.timedelta(minutes=5))]
    later = [("f2", 1, "C,WIRELESS,3", t0 + dt.timedelta(hours=5))]
    also_later = [("f2", 2, "F,WIRELESS,6", t0 + dt.timedelta(hours=5, minutes=1))]
    too_late = [("f3", 1, "D,WIRELESS,4", t0 + dt.timedelta(minutes=20))]
    closing = [("f4", 1, "E,WIRELESS,5", t0 + dt.timedelta(hours=12))]
    folder = f"{scratch}/landing"
    base = time.time() - 100
    # With chained stateful operators Spark drops rows by the previous batch's watermark, so the
    # late row lands two batches after the one that moved the watermark past its window.
    for i, rows in enumerate([first, later, also_later, too_late, closing]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch={i}")
        for path in glob.glob(f"{folder}/batch={i}/*.parquet"):
            os.utime(path, (base + 10 * i, base + 10 * i))
    out = f"{scratch}/windows"
    run(streams.start_lob_counts_watermarked(stream(spark, folder), out, f"{scratch}/state", lateness="1 hour"))
    got = {(r.window_start, r.lob): r.lines for r in spark.read.schema("window_start timestamp, lob string, lines bigint").parquet(out).collect()}
    assert got[(dt.datetime(2026, 1, 1, 0, 0), "WIRELESS")] == 2


def test_upsert_stream_skips_rewrites_that_change_nothing(spark, landing, scratch, data_root):
    lines, parts, folder = landing
    records = ParquetTables(spark, f"{data_root}/sf0.001")("datashare_records")
    create_parquet_table(records, "skip_records", f"{scratch}/records")
    land(parts, folder, 4)
    run(streams.start_upsert_changes(stream(spark, folder), f"{scratch}/state-1"))
    streams.merge_upserts(spark, "skip_records", f"{scratch}/state-1")
    location = table_location(spark, "skip_records")
    before = norm(spark.read.table("skip_records"))
    lines.coalesce(1).write.parquet(f"{scratch}/resend/batch=0")
    run(streams.start_upsert_changes(stream(spark, f"{scratch}/resend"), f"{scratch}/state-2"))
    streams.merge_upserts(spark, "skip_records", f"{scratch}/state-2")
    assert table_location(spark, "skip_records") == location
    assert norm(spark.read.table("skip_records")) == before
