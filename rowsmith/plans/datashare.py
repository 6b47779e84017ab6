"""Telecom datashare: landed delimited lines and the records table they load into.

* ``datashare_lines(source_file, line_no, value, landed_at)`` - raw lines as landed. A line is
  identified by ``(source_file, line_no)``; rows sharing that pair are redelivered copies.
* ``datashare_records(IngestionDate, VGT_Datashare_ID, LOB, BTN)`` - the ingest target.

Lines are read with the ingest's split rule (``rowsmith.functions.text``): fields 1-3 are the
service id, line of business and billing number, field 4 the activity date, field 5 the amount.
A *data line* is well-formed (three or more fields) and not a header.

Reports that count lines first reduce copies to one row per line. Lines are split before that, so
only the line's key and the few fields a report reads are shuffled, never the raw text with its long
notes. Every later group-by (by LOB, BTN, day, file) is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import HEADER_FIRST_FIELD, field, with_line_parts
from rowsmith.functions.values import fail_unless, strict_amount, strict_date, utc_date
from rowsmith.operators.components import connected_components
from rowsmith.operators.projections import stamp_constant
from rowsmith.sources import ParquetTables

LINE_KEY = ("source_file", "line_no")


def distinct_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per ``(source_file, line_no)`` with the given columns and ``copies``.

    Rows sharing a line key are copies of one line, so grouping by the columns too gives one row
    per line while keeping the aggregate hash-based (only a count in its buffer); picking values
    with ``first`` would force a sort-based aggregate.
    """
    return lines.groupBy(*LINE_KEY, *columns).agg(F.count(F.lit(1)).alias("copies"))


def data_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Distinct data lines: their key and the given columns, which may use the line's ``fields``,
    ``id``, ``lob`` and ``btn``. Name only what the report reads; all of it is shuffled."""
    return with_line_parts(lines).where("data").select(*LINE_KEY, *columns).distinct()


def split_lines_to_columns(lines: DataFrame) -> DataFrame:
    """``(VGT_Datashare_ID, LOB, BTN)`` = fields 1-3 of every line, repeats kept.

    Header lines are data here. Any line with fewer than three fields fails the whole job; the
    check is a filter, so it also holds under ``count()``.
    """
    parts = with_line_parts(lines)
    checked = parts.where(
        fail_unless(F.col("well_formed"), F.concat(F.lit("line with fewer than 3 fields: "), F.coalesce(F.col("value"), F.lit("null"))))
    )
    return checked.select(F.col("id").alias("VGT_Datashare_ID"), F.col("lob").alias("LOB"), F.col("btn").alias("BTN"))


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Every row the ingest cannot load as data, with reason blank, too_few_fields or header."""
    parts = with_line_parts(lines)
    reason = (
        F.when(F.col("value") == "", F.lit("blank"))
        .when(~F.col("well_formed"), F.lit("too_few_fields"))
        .when(F.col("header"), F.lit("header"))
    )
    return parts.select("source_file", "line_no", "value", "landed_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def field_count_histogram(lines: DataFrame) -> DataFrame:
    """Rows per number of fields after the split rule, and whether that count is loadable."""
    parts = with_line_parts(lines)
    g = parts.groupBy(F.col("n_fields").cast("int").alias("fields")).agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("loadable", F.col("fields") >= 3)


def lob_record_counts(lines: DataFrame) -> DataFrame:
    """Distinct data lines and distinct ids per exact LOB text."""
    return data_lines(lines, "id", "lob").groupBy("lob").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("ids"))


def btn_amount_totals(lines: DataFrame) -> DataFrame:
    """Per non-empty BTN: distinct data lines, those with an amount, and the exact amount sum."""
    d = data_lines(lines, "btn", strict_amount(field("fields", 5)).alias("amount")).where(F.col("btn") != "")
    return d.groupBy(F.col("btn").alias("BTN")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("priced"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"),
    )


def btn_multi_id(lines: DataFrame) -> DataFrame:
    """BTNs shared by two or more distinct ids, with their line count and sorted LOB texts."""
    d = data_lines(lines, "id", "lob", "btn").where(F.col("btn") != "")
    g = d.groupBy(F.col("btn").alias("BTN")).agg(
        F.count_distinct("id").alias("ids"),
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_set("lob")).alias("lobs"),
    )
    return g.where(F.col("ids") >= 2)


def ingest_file_reconciliation(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct lines and how many are headers, blanks, short or data."""
    kind = (
        F.when(F.col("value") == "", F.lit("blank"))
        .when(~F.col("well_formed"), F.lit("short"))
        .when(F.col("header"), F.lit("header"))
        .when(F.col("data"), F.lit("data"))
    )
    d = distinct_lines(with_line_parts(lines), "landed_at", kind.alias("kind"))
    return d.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blanks"),
        F.count(F.when(F.col("kind") == "short", 1)).alias("short"),
        F.count(F.when(F.col("kind") == "data", 1)).alias("data"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def daily_landing_counts(lines: DataFrame) -> DataFrame:
    """Per UTC landing day: distinct lines, distinct files and raw rows."""
    d = distinct_lines(lines, "landed_at").withColumn("landed_date", utc_date("landed_at"))
    return d.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.sum("copies").alias("rows"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def repeated_line_values(lines: DataFrame) -> DataFrame:
    """Data line texts found at two or more distinct lines, and in how many files."""
    d = data_lines(lines, "value")
    g = d.groupBy("value").agg(F.count(F.lit(1)).alias("positions"), F.count_distinct("source_file").alias("files"))
    return g.where(F.col("positions") >= 2)


def late_line_report(lines: DataFrame, max_lag: int = 7) -> DataFrame:
    """Data lines that landed more than ``max_lag`` days after their activity date."""
    d = data_lines(lines, "id", "landed_at", strict_date(field("fields", 4)).alias("activity_date"))
    lag = F.datediff(utc_date("landed_at"), F.col("activity_date"))
    return d.where(F.col("activity_date").isNotNull()).select(
        "source_file", "line_no", "id", "activity_date", "landed_at", lag.cast("int").alias("lag_days")
    ).where(F.col("lag_days") > max_lag)


def file_landing_lag(lines: DataFrame, max_lag: int = 7) -> DataFrame:
    """Per landed file: data lines with a readable activity date, the min, mean and max days
    from activity to landing (UTC), and how many landed more than ``max_lag`` days late.

    A delivery-SLA view of the same lag the late-line report lists line by line.
    """
    d = data_lines(lines, "landed_at", strict_date(field("fields", 4)).alias("activity_date"))
    lag = F.datediff(utc_date("landed_at"), F.col("activity_date"))
    dated = d.where(F.col("activity_date").isNotNull()).select("source_file", lag.alias("lag"))
    return dated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("dated_lines"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > max_lag, 1)).alias("late_lines"),
    )


# HLL sketch size (log2 of buckets): about 0.8 % standard error; small sets are counted exactly.
HLL_LG_K = 14


def approx_distinct_btn_by_lob(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-empty BTNs per LOB text, from mergeable HLL sketches.

    Copies of a line add the same BTN again, which a distinct count ignores, so the lines are
    not de-duplicated first: one pass, no shuffle beyond the sketch merge.
    """
    d = with_line_parts(lines).where("data")
    btn = F.when(F.col("btn") != "", F.col("btn"))
    return d.groupBy(F.col("lob")).agg(F.hll_sketch_estimate(F.hll_sketch_agg(btn, lg_k)).alias("approx_btns"))


def ingest_delta_ids(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Each id of the landed data lines as new or existing (already in the records), with its
    number of distinct data lines."""
    per_id = data_lines(lines, "id").groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    known = records.select(F.col("VGT_Datashare_ID").alias("_known")).distinct()
    joined = per_id.join(known, per_id["id"] == known["_known"], "left")
    status = F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("existing"))
    return joined.select("id", status.alias("status"), "lines")


def line_id_conflicts(lines: DataFrame) -> DataFrame:
    """Service ids whose distinct data lines disagree on (LOB, BTN): resends and corrections.

    Per id: distinct data lines, distinct (LOB, BTN) versions, the sorted LOB texts, and the LOB
    and BTN of the line an upsert keeps (latest landed_at, then larger source_file, then larger
    line_no). Versions are counted from per-(id, LOB, BTN) partial aggregates, and the kept line
    is a running ``max`` per id, so a heavily resent id is never collected.
    """
    d = data_lines(lines, "id", "lob", "btn", "landed_at")
    per_version = d.groupBy("id", "lob", "btn").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("landed_at", "source_file", "line_no")).alias("last")
    )
    g = per_version.groupBy("id").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("lob")).alias("lobs"),
        F.max(F.struct("last", "lob", "btn")).alias("kept"),
    )
    return g.where(F.col("versions") >= 2).select(
        "id", "lines", "versions", "lobs", F.col("kept.lob").alias("kept_lob"), F.col("kept.btn").alias("kept_btn")
    )


def _records_without_headers(records: DataFrame) -> DataFrame:
    return records.where(F.col("VGT_Datashare_ID") != HEADER_FIRST_FIELD)


def account_clusters(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Accounts: ids connected, transitively, through shared non-empty BTNs.

    Pairs come from data lines and from records (loaded header rows skipped). The grouping is a
    connected-components job on Spark; ``account_id`` is the account's smallest id.
    """
    from_lines = with_line_parts(lines).where("data").select("id", "btn")
    from_records = _records_without_headers(records).select(F.col("VGT_Datashare_ID").alias("id"), F.col("BTN").alias("btn"))
    pairs = from_lines.unionByName(from_records)
    nodes = pairs.select(F.col("id").alias("node")).where(F.col("node").isNotNull()).distinct()
    edges = pairs.where(F.col("btn") != "").select(F.col("id").alias("node"), F.col("btn").alias("link")).distinct()
    comp = connected_components(nodes, edges)
    ids = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    btns = edges.join(comp, "node").select("component", "link").distinct().groupBy("component").agg(
        F.count(F.lit(1)).alias("btns")
    )
    sizes = ids.join(btns, "component", "left")
    return comp.join(sizes, "component").select(
        F.col("node").alias("id"),
        F.col("component").alias("account_id"),
        "ids",
        F.coalesce(F.col("btns"), F.lit(0)).alias("btns"),
    )


def records_daily_counts(records: DataFrame) -> DataFrame:
    """Records and distinct ids per ingestion date (unreadable dates grouped as null)."""
    return records.groupBy(strict_date("IngestionDate").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("VGT_Datashare_ID").alias("ids")
    )


def records_id_conflicts(records: DataFrame) -> DataFrame:
    """Ids whose records disagree on (LOB, BTN), with the distinct versions and LOB texts."""
    r = _records_without_headers(records)
    per_version = r.groupBy("VGT_Datashare_ID", "LOB", "BTN").agg(F.count(F.lit(1)).alias("n"))
    g = per_version.groupBy("VGT_Datashare_ID").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("LOB")).alias("lobs"),
    )
    return g.where(F.col("versions") >= 2)


def lob_btn_cardinality(records: DataFrame) -> DataFrame:
    """Rows, distinct ids and distinct non-empty BTNs per LOB of the records."""
    r = _records_without_headers(records)
    return r.groupBy("LOB").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("VGT_Datashare_ID").alias("ids"),
        F.count_distinct(F.when(F.col("BTN") != "", F.col("BTN"))).alias("btns"),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """One current row per id: latest readable ingestion date, then larger LOB, then larger BTN.

    ``max`` over a struct ordered (readable, date, LOB, BTN, raw date text) is a partial
    aggregate, so an id with many loads costs one running maximum, not a sort.
    """
    r = _records_without_headers(records)
    d = strict_date("IngestionDate")
    rank = F.struct(d.isNotNull().alias("ok"), d.alias("d"), F.col("LOB"), F.col("BTN"), F.col("IngestionDate"))
    g = r.groupBy("VGT_Datashare_ID").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("copies"))
    return g.select(
        F.col("best.IngestionDate").alias("IngestionDate"),
        "VGT_Datashare_ID",
        F.col("best.LOB").alias("LOB"),
        F.col("best.BTN").alias("BTN"),
        "copies",
    )


def _t(spark: SparkSession, tables_dir: str) -> ParquetTables:
    return ParquetTables(spark, tables_dir)


def run_split_lines_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_lines_to_columns(_t(spark, tables_dir)("datashare_lines"))


def run_malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_line_report(_t(spark, tables_dir)("datashare_lines"))


def run_field_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_count_histogram(_t(spark, tables_dir)("datashare_lines"))


def run_lob_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lob_record_counts(_t(spark, tables_dir)("datashare_lines"))


def run_btn_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return btn_amount_totals(_t(spark, tables_dir)("datashare_lines"))


def run_btn_multi_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return btn_multi_id(_t(spark, tables_dir)("datashare_lines"))


def run_ingest_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_file_reconciliation(_t(spark, tables_dir)("datashare_lines"))


def run_daily_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_landing_counts(_t(spark, tables_dir)("datashare_lines"))


def run_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_lines(_t(spark, tables_dir)("datashare_lines"))


def run_repeated_line_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_line_values(_t(spark, tables_dir)("datashare_lines"))


def run_late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_line_report(_t(spark, tables_dir)("datashare_lines"))


def run_file_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_landing_lag(_t(spark, tables_dir)("datashare_lines"))


def run_approx_distinct_btn_by_lob(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_btn_by_lob(_t(spark, tables_dir)("datashare_lines"))


def run_ingest_delta_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ingest_delta_ids(t("datashare_lines"), t("datashare_records"))


def run_account_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return account_clusters(t("datashare_lines"), t("datashare_records"))


def run_line_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_id_conflicts(_t(spark, tables_dir)("datashare_lines"))


def run_records_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_daily_counts(_t(spark, tables_dir)("datashare_records"))


def run_records_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_id_conflicts(_t(spark, tables_dir)("datashare_records"))


def run_lob_btn_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lob_btn_cardinality(_t(spark, tables_dir)("datashare_records"))


def run_datashare_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_records(_t(spark, tables_dir)("datashare_records"))


def stamped_lines(lines: DataFrame, ingestion_date: str = "03-19-2020") -> DataFrame:
    """Fields 1-3 of every line (repeats kept) stamped with an ingestion date; a field that the
    line does not have is null."""
    cols = with_line_parts(lines).select(F.col("id").alias("VGT_Datashare_ID"), F.col("lob").alias("LOB"), F.col("btn").alias("BTN"))
    return stamp_constant(cols, "IngestionDate", ingestion_date).select("IngestionDate", "VGT_Datashare_ID", "LOB", "BTN")


def run_stamp_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stamped_lines(_t(spark, tables_dir)("datashare_lines"))
