"""Long ordered sequences: comparing each row with the one before it, and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.operators.crowding import crowded


def with_previous(df: DataFrame, key: str, part: Column, order: list[str], values: list[str]) -> DataFrame:
    """``df`` with ``previous``: the ``values`` of the row before, as a struct; null for a key's first row.

    Rows with the same ``key``, which may not be null, follow each other in ``order`` (ascending, nulls
    first). ``part`` is an integer that never falls along that order, such as a day number; null counts as lowest.
    The rows of a key are sorted in one task, and without crowded keys the result stays dealt out by ``key`` and sorted, so
    a window over the same order needs no further shuffle. A crowded key is spread over its parts.
    """
    known, many = df.where(F.col(key).isNotNull()), crowded(df, key)
    rows = Window.partitionBy(key).orderBy(*order)
    # Each value by itself: a struct of them would be shuffled along with the columns it is made of.
    before = F.when(F.lag(F.lit(True)).over(rows), F.struct(*[F.lag(v).over(rows).alias(v) for v in values]))
    return known.where(~many).withColumn("previous", before).union(_previous_by_part(known.where(many), key, part, order, values))


def _previous_by_part(df: DataFrame, key: str, part: Column, order: list[str], values: list[str]) -> DataFrame:
    """``with_previous`` where only the rows of one part are sorted in one task. The last row of each part, one row
    per key and part, is then carried over to the next."""
    parted = df.withColumn("part", F.coalesce(part.cast("long"), F.lit(-(1 << 63))))
    row = F.struct(*values)
    inside = Window.partitionBy(key, "part").orderBy(*order)
    last = parted.groupBy(key, "part").agg(F.max(F.struct(*order, row.alias("row"))).alias("last"))
    carried = last.select(key, "part", F.lag("last.row").over(Window.partitionBy(key).orderBy("part")).alias("carried"))
    compared = parted.withColumn("previous", F.lag(row).over(inside)).join(carried, [key, "part"])
    return compared.select(*df.columns, F.coalesce("previous", "carried").alias("previous"))


def with_position(df: DataFrame, key: str, part: Column, order: list[str]) -> DataFrame:
    """``df`` with ``position``: 1, 2, … along ``order`` (ascending, nulls first) among the rows of the same ``key``.

    ``key`` and ``part`` are as in ``with_previous``: rows are numbered within their part, and only the parts' sizes
    are added up per key.
    """
    parted = df.withColumn("part", F.coalesce(part.cast("long"), F.lit(-(1 << 63))))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy(key, "part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select(key, "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    numbered = parted.withColumn("number", F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)))
    return numbered.join(before, [key, "part"]).select(*df.columns, (F.col("before") + F.col("number")).alias("position"))
