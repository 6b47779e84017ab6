"""Proving that a side is small before broadcasting it.

``fits_rows`` takes at most ``max_rows + 1`` rows of ``df`` and measures them: the row count and
the total size of their values as text. A collected ``limit`` scans partitions incrementally and
stops as soon as it has enough rows, and only one integer per row (its width) reaches the driver.
The side may be broadcast only when both stay within the bounds, so the check stays cheap even
when the answer is "too big", and it is a fact about the data rather than a planner estimate.
Callers fall back to a shuffled plan when it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.
DEFAULT_BROADCAST_ROWS = 200_000
# Bytes of value text a broadcast side may hold; far below Spark's 8 GB broadcast limit and small
# next to executor memory, since every executor keeps a copy.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def fits_rows(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most ``max_bytes`` of values."""
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    widths = [r[0] for r in df.select(width).limit(max_rows + 1).collect()]
    return len(widths) <= max_rows and sum(widths) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it provably fits the bounds, else ``df`` unchanged
    (adaptive execution may still broadcast it once runtime sizes are known)."""
    return F.broadcast(df) if fits_rows(df, max_rows, max_bytes) else df
