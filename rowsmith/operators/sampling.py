"""Stratified Bernoulli sampling with at least one row per stratum.

Each row gets a uniform number ``u`` in [0, 1) from a seeded hash of its own values and its place in
storage, so equal rows are drawn independently, the sample is the same however the input is
partitioned or re-read after a lost executor, and a different seed gives a different sample. A row is kept when ``u < fraction``. Each stratum's row
with the smallest ``u`` is found with a partial ``min_by`` aggregate (one row per stratum) and
added only when its ``u`` is not below the fraction, i.e. when the stratum would otherwise be
empty. No join and no shuffle of the rows themselves: a stratum holding a third of the input
costs the same as a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_53 = 1 << 53


def with_place(df: DataFrame) -> DataFrame:
    """Add ``_place``, the file and row number of each row of a frame read straight from Parquet."""
    return df.withColumn("_place", F.struct("_metadata.file_name", "_metadata.row_index"))


def uniform_from_row(df: DataFrame, seed: int) -> Column:
    """A deterministic number in [0, 1) from a seeded hash of all columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(_TWO_POW_53)).cast("double") / float(_TWO_POW_53)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """About ``fraction`` of each stratum's rows, at least one per stratum; columns unchanged.

    ``df`` must be read straight from Parquet, or carry a column ``_place`` that tells equal rows
    apart, which is left out of the result.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    placed = df if "_place" in df.columns else with_place(df)
    columns = [c for c in placed.columns if c != "_place"]
    with_u = placed.withColumn("_u", uniform_from_row(placed, seed))
    drawn = with_u.where(F.col("_u") < fraction).select(*columns)
    smallest = with_u.groupBy(F.col(stratum).alias("_s")).agg(
        F.min("_u").alias("_m"), F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("_u")).alias("_row")
    )
    fallback = smallest.where(F.col("_m") >= fraction).select(*[F.col(f"_row.{c}").alias(c) for c in columns])
    return drawn.unionByName(fallback)
