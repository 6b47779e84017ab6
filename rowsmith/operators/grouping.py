"""Cogrouping two keyed datasets without multiplying them.

A cogroup gives, per key, the bag of values of each side. Collecting raw values per key would
put a hot key's whole bag (a third of a table, say) into one task's memory at once. Instead each
side is first reduced to ``(key, value, multiplicity)`` with a partial aggregate, which bounds a
group by the number of *distinct* values of the key, and the bag is re-expanded only at the end
with ``array_repeat``. Both sides then meet in one ``groupBy`` over their union: one shuffle on
the key and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_bag(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, v, n)``: each distinct value of a key with its multiplicity."""
    return df.groupBy(F.col(key).alias("key"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def _expand(bag: Column) -> Column:
    return F.flatten(F.transform(bag, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def cogroup_bags(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """``(key, left_bag, right_bag)``: per key, sorted arrays of ``struct(v, n)`` for each side.

    A side without values for the key gives an empty array. This is the compact form that
    ``cogroup`` expands and that user functions over cogroups receive.
    """
    lb = value_bag(left, key, left_value)
    rb = value_bag(right, key, right_value)
    l_type = lb.select(F.struct("v", "n")).schema[0].dataType
    r_type = rb.select(F.struct("v", "n")).schema[0].dataType
    both = lb.select("key", F.struct("v", "n").alias("l"), F.lit(None).cast(r_type).alias("r")).unionByName(
        rb.select("key", F.lit(None).cast(l_type).alias("l"), F.struct("v", "n").alias("r"))
    )
    return both.groupBy("key").agg(
        F.sort_array(F.collect_list("l")).alias("left_bag"),
        F.sort_array(F.collect_list("r")).alias("right_bag"),
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """One row per key of either input with all values of each side, repeats kept.

    Each side's values are sorted ascending in their own type's order (binary order for strings,
    numeric order for numbers), and a side with no values gives an empty array, never null.
    """
    bags = cogroup_bags(left, right, key, left_value, right_value)
    return bags.select(
        F.col("key").alias(key),
        _expand(F.col("left_bag")).alias(left_name),
        _expand(F.col("right_bag")).alias(right_name),
    )


def explode_group(left: DataFrame, right: DataFrame, key: str, value: str, count_name: str = "count") -> DataFrame:
    """One row per left row (key, value) with the number of right rows of the same key.

    Keys only the right side has give nothing. The right side is reduced to one row per key
    before the join, so the join's small side stays small; the left side keeps its rows, and hot
    keys on it are split by adaptive skew-join handling.
    """
    counts = right.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    joined = left.join(counts, left[key] == counts["_k"], "left")
    return joined.select(left[key], left[value], F.coalesce(F.col("_n"), F.lit(0)).alias(count_name))
