"""Structured Streaming jobs over landing datashare lines.

Lines arrive as Parquet files in a landing folder (``read_lines_stream``), in any order and in
any batching. Every job keeps its progress in a checkpoint folder under ``state_dir``, so a
restarted query resumes where the last committed micro-batch ended.

Copies of a line (same ``source_file`` and ``line_no``) count once. The streaming
``dropDuplicates`` that removes them keeps one key per line in the state store; since no row
may be dropped for lateness, that state is not bounded by a watermark. Use the RocksDB state
store provider (``rowsmith.session.RECOMMENDED_CONF``) so it lives on disk, not on the heap.

Results that change over time (per-day totals, per-id winners) are written by ``foreachBatch``
as a changelog of updated rows tagged with the micro-batch id, published idempotently
(``rowsmith.sinks.batches.publish_once``), so a replayed micro-batch adds nothing twice. The
final state is read back from the changelog: the latest version of each key. Append-only
results use Spark's file sink, whose metadata log makes them exactly-once by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.functions.text import field, with_line_parts
from rowsmith.functions.values import strict_amount, strict_date, utc_hour_start
from rowsmith.plans.ingest import DEFAULT_INGESTION_DATE, TARGET_COLUMNS, classify
from rowsmith.sinks import rewrite_table, table_location
from rowsmith.session import new_work_dir
from rowsmith.sinks.batches import publish_once, read_published
from rowsmith.sources import ParquetTables

LINES_SCHEMA = "source_file string, line_no bigint, value string, landed_at timestamp"
LINE_KEY = ["source_file", "line_no"]


def read_lines_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, state_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _changelog(state_dir: str, name: str) -> str:
    return f"{state_dir}/changelog/{name}"


def _changelog_writer(state_dir: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        publish_once(tagged, f"{state_dir}/publish/{name}", f"b{batch_id:012d}", _changelog(state_dir, name))

    return write


def _latest(changes: DataFrame, key: list[str]) -> DataFrame:
    """The newest version of each key in a changelog (highest micro-batch id)."""
    w = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch")


def _distinct_data_lines(stream: DataFrame, *columns: Column | str) -> DataFrame:
    """Distinct data lines: their key and the given columns, so no raw text is shuffled."""
    return with_line_parts(stream).where("data").select(*LINE_KEY, *columns).dropDuplicates(LINE_KEY)


# ---------------------------------------------------------------- per-day amounts


def start_activity_daily_amounts(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running lines and exact amount per (activity day, LOB); late lines update their day."""
    d = _distinct_data_lines(
        stream, strict_date(field("fields", 4)).alias("activity_date"), "lob", strict_amount(field("fields", 5)).alias("amount")
    ).where(F.col("activity_date").isNotNull() & F.col("amount").isNotNull())
    agg = d.groupBy("activity_date", "lob").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(22,2)").alias("amount")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(state_dir, "daily_amounts"))
    return _start(writer, state_dir, "daily_amounts", available_now)


def activity_daily_amounts(spark: SparkSession, state_dir: str) -> DataFrame:
    changes = read_published(
        spark, _changelog(state_dir, "daily_amounts"), "activity_date date, lob string, lines bigint, amount decimal(22,2), _batch bigint"
    )
    return _latest(changes, ["activity_date", "lob"])


# ---------------------------------------------------------------- hourly counts


def start_lob_hourly_counts(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Distinct lines per (landing hour, LOB, id), kept as running state with no watermark.

    Counting per id (rather than per hour and LOB directly) keeps each state entry small; the
    per-(hour, LOB) line and id counts are one aggregate over the final per-id state.
    """
    d = _distinct_data_lines(stream, utc_hour_start("landed_at").alias("window_start"), "lob", "id")
    agg = d.groupBy("window_start", "lob", "id").agg(F.count(F.lit(1)).alias("lines"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(state_dir, "hourly_ids"))
    return _start(writer, state_dir, "hourly_ids", available_now)


def lob_hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    changes = read_published(
        spark, _changelog(state_dir, "hourly_ids"), "window_start timestamp, lob string, id string, lines bigint, _batch bigint"
    )
    per_id = _latest(changes, ["window_start", "lob", "id"])
    return per_id.groupBy("window_start", "lob").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("ids"))


def start_lob_counts_watermarked(stream: DataFrame, out_dir: str, state_dir: str, lateness: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Data lines per LOB and landing hour, finalized once the watermark passes a window.

    Rows later than ``lateness`` behind the latest landing time seen are dropped, and so is the
    duplicate-line state for them, so all state stays bounded. Each finished window is appended
    once to a Parquet folder by the exactly-once file sink. As Spark does for chained stateful
    operators (de-duplication, then the window count), a row is judged late against the watermark
    of the previous micro-batch.
    """
    lines = with_line_parts(stream.withWatermark("landed_at", lateness)).where("data")
    d = lines.select(*LINE_KEY, "landed_at", "lob").dropDuplicatesWithinWatermark(LINE_KEY)
    agg = d.groupBy(F.window("landed_at", "1 hour").alias("w"), F.col("lob")).agg(F.count(F.lit(1)).alias("lines"))
    out = agg.select(F.col("w.start").alias("window_start"), "lob", "lines")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, state_dir, "watermarked_counts", available_now)


# ---------------------------------------------------------------- per-id results


def start_first_arrival_ids(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """The earliest landed data line per id (landed_at, then source_file, then line_no).

    A running ``min`` per id; a late row that landed earlier simply wins when it arrives.
    """
    d = with_line_parts(stream).where("data")
    first = F.min(F.struct("landed_at", "source_file", "line_no", "lob", "btn"))
    agg = d.groupBy("id").agg(first.alias("f")).select(
        "id",
        F.col("f.source_file").alias("source_file"),
        F.col("f.line_no").alias("line_no"),
        F.col("f.landed_at").alias("landed_at"),
        F.col("f.lob").alias("LOB"),
        F.col("f.btn").alias("BTN"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(state_dir, "first_arrival"))
    return _start(writer, state_dir, "first_arrival", available_now)


def first_arrival_ids(spark: SparkSession, state_dir: str) -> DataFrame:
    changes = read_published(
        spark,
        _changelog(state_dir, "first_arrival"),
        "id string, source_file string, line_no bigint, landed_at timestamp, LOB string, BTN string, _batch bigint",
    )
    return _latest(changes, ["id"])


def start_unknown_id_lines(stream: DataFrame, records: DataFrame, out_dir: str, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Distinct data lines whose id is not in ``records``, which is read once, before the stream starts."""
    spark = stream.sparkSession
    known_dir = f"{state_dir}/known_ids/{uuid.uuid4().hex[:12]}"
    records.select(F.col("VGT_Datashare_ID").alias("id")).distinct().write.parquet(known_dir)
    known = spark.read.parquet(known_dir)
    d = _distinct_data_lines(stream, "id", "landed_at").join(known, "id", "left_anti").select("source_file", "line_no", "id", "landed_at")
    writer = d.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, state_dir, "unknown_ids", available_now)


# ---------------------------------------------------------------- ingest into the target table


def start_text_ingest(
    stream: DataFrame,
    target_table: str,
    quarantine_table: str,
    state_dir: str,
    ingestion_date: str = DEFAULT_INGESTION_DATE,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct well-formed line once to ``target_table``; short lines go once to
    ``quarantine_table``. Both tables must exist.

    Each micro-batch is published into the tables' folders by ``publish_once`` under its batch
    id, so a micro-batch replayed after a restart appends nothing twice. Per-line outcomes are
    kept in a changelog for ``text_ingest_results``.
    """
    spark = stream.sparkSession
    target_cols = spark.read.table(target_table).columns
    q_cols = spark.read.table(quarantine_table).columns
    lines = stream.dropDuplicates(LINE_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        classified = classify(batch, ingestion_date).persist()
        try:
            tag = f"b{batch_id:012d}"
            appended = classified.where(F.col("status") == "appended")
            quarantined = classified.where(F.col("status") == "quarantined").withColumn("reason", F.lit("too_few_fields"))
            # A rewrite moves a table to a new folder, so the folder is looked up for each micro-batch.
            publish_once(appended.select(*target_cols), f"{state_dir}/publish/target", tag, table_location(spark, target_table))
            publish_once(quarantined.select(*q_cols), f"{state_dir}/publish/quarantine", tag, table_location(spark, quarantine_table))
            outcome = classified.select("source_file", "line_no", "status", *TARGET_COLUMNS).withColumn("_batch", F.lit(batch_id).cast("bigint"))
            publish_once(outcome, f"{state_dir}/publish/outcome", tag, _changelog(state_dir, "ingest_outcome"))
        finally:
            classified.unpersist()
        spark.sql(f"REFRESH TABLE {target_table}")
        spark.sql(f"REFRESH TABLE {quarantine_table}")

    writer = lines.writeStream.foreachBatch(write)
    return _start(writer, state_dir, "text_ingest", available_now)


def text_ingest_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per ingested line: source_file, line_no, status and the four target values."""
    schema = (
        "source_file string, line_no bigint, status string, IngestionDate string, VGT_Datashare_ID string, "
        "LOB string, BTN string, _batch bigint"
    )
    return read_published(spark, _changelog(state_dir, "ingest_outcome"), schema).drop("_batch")


UPSERT_CHANGES = "id string, landed_at timestamp, source_file string, line_no bigint, lob string, btn string, _batch bigint"


def start_upsert_changes(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep a changelog of the newest landed line per id, for ``merge_upserts``.

    The running winner per id (latest landed_at, then source_file, then line_no) is a streaming
    ``max``, so a late older line never wins.
    """
    d = with_line_parts(stream).where("data")
    winners = d.groupBy("id").agg(F.max(F.struct("landed_at", "source_file", "line_no", "lob", "btn")).alias("w"))
    writer = winners.select("id", "w.*").writeStream.outputMode("update").foreachBatch(_changelog_writer(state_dir, "upsert"))
    return _start(writer, state_dir, "upsert", available_now)


def merge_upserts(spark: SparkSession, target_table: str, state_dir: str, run_date: str = DEFAULT_INGESTION_DATE) -> DataFrame:
    """Merge the winners of the changelog into ``target_table``: one row for each winning id.

    Call it after a run, or at an interval: the table is rewritten once however many micro-batches
    there were, and not at all if every winner already is the only row of its id. Merging again
    changes nothing. Returns the table after the merge.
    """
    changes = read_published(spark, _changelog(state_dir, "upsert"), UPSERT_CHANGES)
    snapshot = new_work_dir(spark, "upsert-winners")
    _latest(changes, ["id"]).select("id", "lob", "btn").write.parquet(snapshot)
    winners = spark.read.parquet(snapshot)
    fresh = _fresh_rows(winners, run_date)
    current = spark.read.table(target_table).select(*TARGET_COLUMNS)
    touched = current.join(winners.select(F.col("id").alias("VGT_Datashare_ID")), "VGT_Datashare_ID", "left_semi").select(*TARGET_COLUMNS)
    if fresh.exceptAll(touched).limit(1).count() or touched.exceptAll(fresh).limit(1).count():
        rewrite_table(spark, target_table, lambda rows: _merge_winners(rows, winners, run_date))
    return spark.read.table(target_table)


def _fresh_rows(winners: DataFrame, run_date: str) -> DataFrame:
    return winners.select(
        F.lit(run_date).alias("IngestionDate"),
        F.col("id").alias("VGT_Datashare_ID"),
        F.col("lob").alias("LOB"),
        F.col("btn").alias("BTN"),
    )


def _merge_winners(current: DataFrame, winners: DataFrame, run_date: str) -> DataFrame:
    kept = current.join(winners.select(F.col("id").alias("VGT_Datashare_ID")), "VGT_Datashare_ID", "left_anti")
    return kept.select(*TARGET_COLUMNS).unionByName(_fresh_rows(winners, run_date))


# ---------------------------------------------------------------- runners over a Parquet folder


def _table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_stream(spark, tables_dir, "datashare_lines.parquet")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_activity_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_work_dir(spark, "stream-daily-amounts")
    _run(start_activity_daily_amounts(_table_stream(spark, tables_dir), state))
    return activity_daily_amounts(spark, state)


def run_stream_lob_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_work_dir(spark, "stream-hourly-counts")
    _run(start_lob_hourly_counts(_table_stream(spark, tables_dir), state))
    return lob_hourly_counts(spark, state)


def run_stream_lob_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_work_dir(spark, "stream-watermarked-counts")
    out = f"{state}/windows"
    _run(start_lob_counts_watermarked(_table_stream(spark, tables_dir), out, state))
    return spark.read.schema("window_start timestamp, lob string, lines bigint").parquet(out)


def run_stream_first_arrival_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_work_dir(spark, "stream-first-arrival")
    _run(start_first_arrival_ids(_table_stream(spark, tables_dir), state))
    return first_arrival_ids(spark, state)


def run_stream_unknown_id_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_work_dir(spark, "stream-unknown-ids")
    out = f"{state}/lines"
    records = ParquetTables(spark, tables_dir)("datashare_records")
    _run(start_unknown_id_lines(_table_stream(spark, tables_dir), records, out, state))
    return spark.read.schema("source_file string, line_no bigint, id string, landed_at timestamp").parquet(out)


__all__ = [
    "LINES_SCHEMA",
    "activity_daily_amounts",
    "first_arrival_ids",
    "lob_hourly_counts",
    "merge_upserts",
    "read_lines_stream",
    "start_activity_daily_amounts",
    "start_first_arrival_ids",
    "start_lob_counts_watermarked",
    "start_lob_hourly_counts",
    "start_text_ingest",
    "start_unknown_id_lines",
    "start_upsert_changes",
    "text_ingest_results",
]
