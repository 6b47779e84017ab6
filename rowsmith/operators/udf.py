"""Hooks for a caller's own per-row and per-cogroup logic.

Prefer the column-expression forms (``flat_map_columns``): they run in the JVM inside whole-stage
code generation. The Python forms exist for logic that built-in functions cannot express; they
move data in Arrow batches, never one row per call across the JVM boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rowsmith.operators.grouping import cogroup_bags
from rowsmith.session import ship_library


def flat_map_columns(df: DataFrame, fn: Callable[[DataFrame], Column]) -> DataFrame:
    """Zero or more rows per input row from an array-of-structs expression, exploded in the JVM.

    ``fn(df)`` returns a Column of ``array<struct<...>>``; each struct becomes one output row.
    """
    return df.select(F.explode(fn(df)).alias("_r")).select("_r.*")


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable], schema: T.StructType | str) -> DataFrame:
    """Apply a stateless Python function to every row; it may emit zero or more rows.

    ``fn`` takes a row as a dict and yields tuples or dicts matching ``schema``. Rows travel in
    Arrow record batches (``mapInArrow``), one Python call per row only inside the worker.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for item in fn(row):
                    rows.append(item if isinstance(item, dict) else dict(zip(names, item)))
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(run, out_schema)


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    fn: Callable[[object, pa.Table, pa.Table], pa.Table],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn(key, left_values, right_values)`` to every key of either input.

    Each side of a key arrives as an Arrow table ``(value, n)``: every distinct value with its
    multiplicity (repeating each value ``n`` times restores the raw bag). Handing over the
    compact bag rather than raw rows bounds a group by its distinct values, so a key holding a
    third of a table does not have to fit in one Python worker. A side without values gives an
    empty table. ``fn`` returns zero or more rows of ``schema``, as an Arrow table or as an
    iterable of tuples or dicts (cheaper when a key gives one row).

    The bags are built in the JVM (``cogroup_bags``: partial aggregates and one ``groupBy``), and
    keys then reach Python in Arrow record batches of many keys each (``mapInArrow``), so the
    per-key cost is one Python call, not one round trip between the JVM and a Python worker.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)
    bags = cogroup_bags(left, right, key, left_value, right_value)

    def side(bag) -> pa.Table:
        table = pa.Table.from_struct_array(bag.values)
        return table.rename_columns(["value", "n"])

    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lefts, rights = batch.column(0), batch.column(1), batch.column(2)
            tables, rows = [], []
            for i in range(batch.num_rows):
                out = fn(keys[i].as_py(), side(lefts[i]), side(rights[i]))
                if isinstance(out, pa.Table):
                    tables.append(out.cast(arrow_schema))
                else:
                    rows.extend(r if isinstance(r, dict) else dict(zip(names, r)) for r in out)
            if rows:
                tables.append(pa.Table.from_pylist(rows, schema=arrow_schema))
            if tables:
                yield from pa.concat_tables(tables).to_batches()

    ship_library(left.sparkSession)
    return bags.mapInArrow(run, out_schema)
