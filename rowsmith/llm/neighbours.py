"""Exact nearest neighbours by inner product, with vectors grouped into Voronoi cells.

Every vector belongs to the cell of its closest pivot. A cell's summary, its pivot and radius, bounds
the score any of its members can reach for a query: ``q.pivot + |q| * radius``. A query is solved in its
own cell first, which gives its fifth best score so far, and is then sent only to cells whose bound
reaches that score. Cells are dealt into blocks of bounded size and queries into chunks, so a cell that
holds a third of all vectors is spread over many tasks.

Pivots come from a bounded sample of vectors; they decide how much is skipped, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.session import new_work_dir, ship_library
from rowsmith.sources import ParquetTables

NEIGHBOURS = 5
QUERY_EVERY = 50
SCALE = 256
PIVOTS = 32
BLOCK_ROWS = 1024

CELLS = "vec_id long, cell int, apart double, numbers array<double>"
FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List values as rows, padded with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), pa.float64()))


def assign_cells(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Scaled whole numbers of each vector, its cell and its distance from the pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.floor(scale * _matrix(batch.column("embedding"), pivots.shape[1]))
            squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
            cell = squares.argmin(axis=1)
            apart = np.linalg.norm(rows - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cell, pa.int32()), pa.array(apart), _lists(rows)], names=["vec_id", "cell", "apart", "numbers"])

    return vectors.mapInArrow(run, CELLS)


def _packed(rows: DataFrame, part: str, name: str, sizes: DataFrame) -> DataFrame:
    """One row per cell and part of about BLOCK_ROWS rows."""
    dealt = rows.join(F.broadcast(sizes), "cell").withColumn(part, F.expr("pmod(xxhash64(vec_id), parts)"))
    return dealt.groupBy("cell", part).agg(F.collect_list(F.struct("vec_id", "numbers")).alias(name))


def _part_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))


def cells_in_reach(queries: np.ndarray, least: np.ndarray, pivots: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each query and cell, whether a member of the cell could score ``least`` or more. A cell without
    members has the radius minus infinity."""
    held = np.isfinite(radius)
    bound = queries @ pivots.T + np.linalg.norm(queries, axis=1)[:, None] * np.where(held, radius, 0)
    # One more than rounding can take away.
    return (least[:, None] <= bound * (1 + 1e-12) + 1) & held


def solve_locally(routed: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each block for each query that was sent to its cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("queries"), batch.column("block"), strict=True):
                queries, vectors = (x.values.flatten() for x in (asked, held))
                width = len(queries[1][0])
                ids = vectors[0].to_numpy()
                by_id = np.argsort(ids)
                ids = ids[by_id]
                left, right = (x[1].flatten().to_numpy().reshape(-1, width) for x in (queries, vectors))
                right = right[by_id]
                largest = (np.abs(left).max(initial=0) * np.abs(right).max(initial=0)) * width
                # Doubles are exact for whole numbers up to 2**53.
                scores = (left @ right.T).astype(np.int64) if largest < 2**53 else left.astype(np.int64) @ right.astype(np.int64).T
                own = queries[0].to_numpy()
                # Ascending order of the negated scores keeps equal ones by id; a query's own row goes last.
                down = np.where(own[:, None] == ids, np.iinfo(np.int64).max, -scores)
                best = np.argsort(down, axis=1, kind="stable")[:, :k]
                query, vector, score = np.repeat(own, best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()
                other = query != vector
                yield pa.RecordBatch.from_arrays([pa.array(x[other], pa.int64()) for x in (query, vector, score)], names=["query_id", "vec_id", "score"])

    return routed.join(blocks, "cell").select("queries", "block").mapInArrow(run, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query`` holds, the ``k`` other vectors
    with the highest inner product; equal scores go by the smaller ``vec_id``.

    Components count as ``floor(scale * x)``. Vectors that are null, or hold a null or a component that is
    not finite, and rows without ``vec_id`` take no part. A shorter vector counts as padded with zeros.
    Equal rows count once. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    work = new_work_dir(spark, "neighbours")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and embedding is not null").where(finite).distinct()
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(sample)), width))
    for i, row in enumerate(sample):
        pivots[i, : len(row["embedding"])] = np.floor(scale * np.array(row["embedding"]))
    assign_cells(usable, pivots, scale).write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")
    # At most one row per pivot.
    radii = {r["cell"]: r["radius"] for r in cells.groupBy("cell").agg(F.max("apart").alias("radius")).collect()}
    blocks = _packed(cells, "part", "block", _part_sizes(cells)).select("cell", "block")
    queries = cells.where(is_query).select("vec_id", "cell", "numbers")

    def sent(rows: DataFrame) -> DataFrame:
        return _packed(rows, "chunk", "queries", _part_sizes(rows)).select("cell", "queries")

    _best(solve_locally(sent(queries), blocks, k), k).drop("rank").write.parquet(f"{work}/own-cell")
    near = spark.read.parquet(f"{work}/own-cell")
    reached = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius = np.array([radii.get(i, -np.inf) for i in range(len(pivots))])
        for batch in batches:
            rows = batch.column("numbers").flatten().to_numpy().reshape(-1, width)
            least = batch.column("least").to_numpy(zero_copy_only=False).astype(float)
            wanted = cells_in_reach(rows, np.nan_to_num(least, nan=-np.inf), pivots, radius)
            wanted[np.arange(len(rows)), batch.column("cell").to_numpy()] = False
            row, cell = np.nonzero(wanted)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(row)), pa.array(cell, pa.int32()), _lists(rows[row])], names=["vec_id", "cell", "numbers"])

    known = queries.join(reached.where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "least"), "vec_id", "left")
    routed = known.select("vec_id", "cell", "numbers", "least").mapInArrow(route, "vec_id long, cell int, numbers array<double>")
    found = near.unionByName(solve_locally(sent(routed), blocks, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest_neighbours(ParquetTables(spark, tables_dir)("embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
