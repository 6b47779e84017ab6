"""Idempotent publication of one batch of rows into a Parquet folder.

Structured Streaming may run a micro-batch again after a failure (``foreachBatch`` is
at-least-once), and a rerun job may repeat a step. ``publish_once`` makes that harmless without
a transactional table format:

1. the batch is written to ``<state_dir>/staged/<tag>/<attempt>/`` - a fresh folder per attempt,
   so no attempt ever touches another's files;
2. once one attempt has completed (Spark's ``_SUCCESS`` marker), every later attempt reuses it;
3. its files are moved into the target folder under names carrying the tag. A move is atomic
   and removes the staged file, so repeating step 3 moves exactly the files still missing.

Replaying a tag therefore leaves the target exactly as one successful publication would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder in one atomic step; ``target`` must not exist, its parent must."""
    fs, p = _fs(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never an input)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move_parts(spark: SparkSession, staged: str, target_dir: str, tag: str) -> int:
    """Move the ``part-*`` files of ``staged`` into ``target_dir`` as ``part-<tag>-...``."""
    fs, p = _fs(spark, staged)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target_dir))
    if not fs.exists(p):
        return 0
    moved = 0
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not name.startswith("part-"):
            continue
        target = jvm.org.apache.hadoop.fs.Path(f"{target_dir}/part-{tag}-{name[5:]}")
        if fs.exists(target):
            continue
        rename(spark, status.getPath().toString(), target.toString())
        moved += 1
    return moved


def publish_once(df: DataFrame, state_dir: str, tag: str, target_dir: str) -> None:
    """Publish ``df`` into the Parquet folder ``target_dir`` exactly once per ``tag``."""
    spark = df.sparkSession
    base = f"{state_dir}/staged/{tag}"
    complete = [a for a in list_dirs(spark, base) if exists(spark, f"{base}/{a}/_SUCCESS")]
    if complete:
        source = f"{base}/{complete[0]}"
    else:
        source = f"{base}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(source)
    move_parts(spark, source, target_dir, tag)


def read_published(spark: SparkSession, target_dir: str, schema: str) -> DataFrame:
    """All rows published into ``target_dir`` (none when nothing was published yet)."""
    if not exists(spark, target_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target_dir)
