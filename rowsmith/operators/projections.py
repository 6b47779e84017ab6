"""Row-wise reshaping: pick fields, key a table, stamp a constant.

All three are projections: no shuffle, and Catalyst prunes the scan to the columns they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import format_delimited_line
from rowsmith.functions.values import checked_key


def project_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The named fields as strings, in the given order; other columns are dropped."""
    return df.select(*[F.col(f).cast("string").alias(f) for f in fields])


def key_by(df: DataFrame, key: str, payload: Sequence[str], sep: str = ", ", require: Sequence[str] = ()) -> DataFrame:
    """``(key, payload)``: the key column and the payload fields joined into one string.

    A null payload field prints ``null``. A null key, or a null in ``require`` (for a
    single-field payload that must be present), fails the job: such a row cannot be keyed.
    """
    k = checked_key(key, *require, message=f"null {key} or required payload")
    value = df[payload[0]].cast("string") if len(payload) == 1 else format_delimited_line(*payload, sep=sep)
    return df.select(k.alias("key"), value.alias("payload"))


def stamp_constant(df: DataFrame, name: str, value: str) -> DataFrame:
    """``df`` with column ``name`` set to the literal ``value`` on every row."""
    return df.withColumn(name, F.lit(value))
