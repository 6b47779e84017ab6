"""Writing named text files and appending to or replacing tables.

Text output is verbatim: no header, no quoting, no trimming (a CSV writer would quote and trim
lines such as ``"C, 300, "``). Spark names its files ``part-*``; the exports want
``<prefix>-SSSSS-of-NNNNN<suffix>``, so each write goes to a staging folder first and its part
files are then renamed through the Hadoop file system. Only file names pass through the
driver, never rows. A failed write leaves no named file behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sinks.batches import _fs, rename


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _part_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    return sorted(names)


def _publish(spark: SparkSession, parts: list[str], out_dir: str, prefix: str, suffix: str) -> list[str]:
    fs, out = _fs(spark, out_dir)
    fs.mkdirs(out)
    targets = []
    if not parts:
        target = f"{out_dir}/{prefix}-00000-of-00001{suffix}"
        fs.create(_jpath(spark, target), False).close()
        return [target]
    n = len(parts)
    for i, src in enumerate(parts):
        target = f"{out_dir}/{prefix}-{i:05d}-of-{n:05d}{suffix}"
        rename(spark, src, target)
        targets.append(target)
    return targets


def _drop_staging(spark: SparkSession, staging: str) -> None:
    fs, p = _fs(spark, staging)
    fs.delete(p, True)


def write_text_files(
    lines: DataFrame, out_dir: str, prefix: str, suffix: str = ".csv", *, single_file: bool = False, line_col: str = "line"
) -> list[str]:
    """Write one string column verbatim as ``<out_dir>/<prefix>-SSSSS-of-NNNNN<suffix>`` files.

    The shard count is Spark's choice (one per output partition) unless ``single_file`` is set,
    in which case a shuffle gathers the rows into one writer while the upstream plan stays
    parallel (``coalesce(1)`` would instead run the whole plan in one task). No rows at all
    still give one empty file. Returns the written paths.
    """
    df = lines.select(F.col(line_col).alias("value"))
    if single_file:
        df = df.repartition(1)
    spark = spark_of(lines)
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    try:
        df.write.mode("errorifexists").text(staging)
        return _publish(spark, _part_files(spark, staging), out_dir, prefix, suffix)
    finally:
        _drop_staging(spark, staging)


def write_text_groups(
    rows: DataFrame, group_col: str, prefixes: dict[str, str], out_dir: str, suffix: str = ".csv", *, line_col: str = "line"
) -> dict[str, str]:
    """Write each group of lines as exactly one text file, all groups in one Spark job.

    ``prefixes`` maps each group value to its file prefix. The rows are hash-partitioned on the
    group column, so every group lands in one task and one file, while all groups are written in
    parallel from a single pass over the inputs. A group without rows still gets an empty file.
    Returns group -> path.
    """
    spark = spark_of(rows)
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    try:
        _write_groups(rows, group_col, line_col, staging)
        written = {}
        for group, prefix in prefixes.items():
            parts = _part_files(spark, f"{staging}/{group_col}={group}")
            if len(parts) > 1:
                raise RuntimeError(f"group {group} was written as {len(parts)} files")
            written[group] = _publish(spark, parts, out_dir, prefix, suffix)[0]
        return written
    finally:
        _drop_staging(spark, staging)


def _write_groups(rows: DataFrame, group_col: str, line_col: str, staging: str) -> None:
    (
        rows.select(F.col(group_col), F.col(line_col).alias("value"))
        .repartition(F.col(group_col))
        .write.mode("errorifexists")
        .partitionBy(group_col)
        .text(staging)
    )


def read_text_files(spark: SparkSession, out_dir: str, prefix: str, suffix: str = ".csv") -> DataFrame:
    """Read back the lines written under a prefix, as column ``line``."""
    return spark.read.text(f"{out_dir}/{prefix}-*-of-*{suffix}").withColumnRenamed("value", "line")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def append_by_name(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, binding columns by name.

    Fails, creating nothing, when the table does not exist or ``df`` has a column the table
    lacks; columns the table has but ``df`` lacks become null. Not idempotent: running it twice
    appends twice. (``saveAsTable`` would create a missing table and ``insertInto`` binds by
    position, which silently swaps same-typed columns.)
    """
    spark = spark_of(df)
    view = f"rowsmith_append_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"].rstrip("/")
    raise ValueError(f"table {table} has no location")


def rewrite_table(spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame]) -> str:
    """Atomically replace the contents of an unpartitioned Parquet table with ``change(contents)``.

    The new contents are written in full to a fresh folder beside the current one, and only then
    does one catalog update point the table at it, so a reader sees either the old or the new
    contents, never a mix. Files that were appended to the old folder in the meantime were not
    read; they move to the new one, as if appended after the rewrite. The other old files are left
    in place for readers still using them. Rewrites of one table must not overlap each other.
    Returns the new location.
    """
    current = table_location(spark, table)
    # Read by path: a frame of the table itself would also see files that are appended later.
    contents = spark.read.schema(spark.read.table(table).schema).parquet(current)
    read = {path.rsplit("/", 1)[1] for path in contents.inputFiles()}
    target = f"{current.rsplit('/', 1)[0]}/{table.split('.')[-1]}-v{uuid.uuid4().hex[:12]}"
    change(contents).select(*contents.columns).write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    for path in _part_files(spark, current):
        name = path.rsplit("/", 1)[1]
        if name not in read:
            rename(spark, path, f"{target}/{name}")
    spark.sql(f"REFRESH TABLE {table}")
    return target


def create_parquet_table(df: DataFrame, table: str, location: str) -> None:
    """Write ``df`` as Parquet at ``location`` and register it as catalog table ``table``."""
    spark = spark_of(df)
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


__all__ = [
    "create_parquet_table",
    "append_by_name",
    "read_text_files",
    "rewrite_table",
    "table_location",
    "write_text_files",
    "write_text_groups",
]
