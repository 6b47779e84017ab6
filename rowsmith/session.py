"""Session settings and the shared work folder.

Jobs that write (exports, ingests, streams, checkpoints) need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import ctypes
import os
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for day/hour bucketing, ANSI errors, and adaptive
# execution for runtime broadcast decisions, partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rowsmith", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` or the context's checkpoint folder.

    A local-mode session without one gets a new temporary folder (and uses it for checkpoints);
    any other session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="rowsmith-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
# Spark hands texts to Python workers in batches of 10,000 rows, which may be gigabytes. This bounds a batch.
BATCH_BYTES_KEY, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20


def ship_library(spark: SparkSession) -> None:
    """Make ``rowsmith`` importable in Python workers, once per application.

    Python UDFs defined in this package are pickled by reference, so workers must import it.
    The package is zipped on the driver and distributed with ``addPyFile``, as ``--py-files``
    would do; a cluster where the package is installed on every node loses nothing.

    Where the session sets no size for the batches that workers get, it is set to ``BATCH_BYTES``.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="rowsmith-lib-")
    archive = shutil.make_archive(
        os.path.join(archive_dir, "rowsmith"), "zip", root_dir=os.path.dirname(package_dir), base_dir="rowsmith"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def release_memory() -> None:
    """Give memory that this process has freed back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, releasing memory after the last batch.

    Spark keeps Python workers for later tasks, often more of them than run at once. Each would hold on to
    the most that any of its tasks took.
    """

    def to_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return to_the_end
