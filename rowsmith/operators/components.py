"""Connected components of large graphs by randomised contraction.

Every round gives each node a new random rank and lets it follow the best-ranked node among itself
and its neighbours. Nodes that follow the same node become one, and only edges between different
ones go on to the next round. Because ranks are drawn anew, the graph shrinks by a constant factor
on average whatever its shape, so a chain of n nodes takes about ``2 * log2(n)`` rounds in any order
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). There is no limit on
rounds: each one with edges left makes progress.

What a round found is written to the shared work folder, which cuts the lineage, and only edges
between nodes that are still apart are read again. A node with very many neighbours is safe: its
neighbours are reduced to one candidate per task before the shuffle, and adaptive execution splits
the joins on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import new_work_dir
from rowsmith.sinks.batches import remove_folder


def follow_best(edges: DataFrame, round_no: int) -> DataFrame:
    """``(node, leader)`` for the nodes of ``edges`` (``a``, ``b``, both directions present)."""
    # Spark writes numbers into the code that it generates, but not strings. So all rounds run the same classes.
    salt = F.lit(str(round_no))
    ranked = F.struct(F.xxhash64(F.col("b"), salt).alias("rank"), F.col("b").alias("node"))
    own = F.struct(F.xxhash64(F.col("a"), salt).alias("rank"), F.col("a").alias("node"))
    return edges.groupBy("a").agg(F.min(ranked).alias("best")).select(F.col("a").alias("node"), F.least(own, "best")["node"].alias("leader"))


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``pairs`` (columns ``a`` and ``b`` of one type).

    A component is named by its smallest node. Pairs may repeat, come in either order or join a
    node to itself; pairs with a null are ignored.
    """
    spark = pairs.sparkSession
    work = new_work_dir(spark, "components")
    pairs.where("a is not null and b is not null").select("a", "b").write.parquet(f"{work}/pairs")
    given = spark.read.parquet(f"{work}/pairs")
    edges = given.union(given.select("b", "a")).where("a != b").distinct()
    edges.write.parquet(f"{work}/edges-0")
    leaders: list[DataFrame] = []
    while True:
        n = len(leaders)
        edges = spark.read.parquet(f"{work}/edges-{n}")
        if edges.isEmpty():
            break
        follow_best(edges, n).write.parquet(f"{work}/leaders-{n}")
        found = spark.read.parquet(f"{work}/leaders-{n}")
        leaders.append(found)
        left = found.select(F.col("node").alias("a"), F.col("leader").alias("la"))
        right = found.select(F.col("node").alias("b"), F.col("leader").alias("lb"))
        edges.join(left, "a").join(right, "b").where("la != lb").select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct().write.parquet(f"{work}/edges-{n + 1}")
        remove_folder(spark, f"{work}/edges-{n}")
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    if not leaders:
        return nodes.select("node", F.col("node").alias("component"))
    # From the last round back: each step then handles only the nodes that its round still had.
    placed = leaders[-1]
    for earlier in reversed(leaders[:-1]):
        step = placed.select(F.col("node").alias("leader"), F.col("leader").alias("last"))
        placed = earlier.join(step, "leader", "left").select("node", F.coalesce("last", "leader").alias("leader"))
    placed.write.parquet(f"{work}/placed")
    placed = spark.read.parquet(f"{work}/placed")
    smallest = placed.groupBy("leader").agg(F.min("node").alias("component"))
    named = placed.join(smallest, "leader").select("node", "component")
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component, size)`` for every distinct node, where nodes that share a link are connected.

    ``nodes`` has a string column ``node``; ``edges`` has string columns ``node``, one of ``nodes``, and
    ``link``. Rows may repeat. Null nodes are left out, and a null or empty link connects nothing. A
    component is named by its smallest node in binary string order; ``size`` is its number of nodes.

    Links are contracted, not nodes: two links are one where a node has both. Only links with several
    rows count, and most nodes have at most one of those, so the contracted graph is far smaller than
    the given one. Its links are numbered, which keeps long names out of the rounds.
    """
    spark = nodes.sparkSession
    work = new_work_dir(spark, "links")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    # Filtered after writing: a filter would compute the link once more.
    named = kept(edges.select(F.col("node").cast("string"), F.col("link").cast("string")), "named").where("node is not null and link != ''")
    shared = named.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written before use, so that a task that runs again cannot change a number.
    links = kept(shared.select("link", F.monotonically_increasing_id().alias("number")), "links")
    ties = kept(named.join(links, "link").select("node", "number"), "ties")
    every = nodes.select(F.col("node").cast("string"), F.lit(None).cast("long").alias("number")).where("node is not null").union(ties)
    tied = kept(every.groupBy("node").agg(F.min("number").alias("first"), F.max("number").alias("last")), "tied")
    pairs = ties.join(tied.where("first != last"), "node").where("number != first").select(F.col("first").alias("a"), F.col("number").alias("b"))
    joined = components_of_pairs(pairs).select(F.col("node").alias("first"), F.col("component").alias("group"))

    # Nodes are summed up by link before links are by component.
    by_link = tied.where("first is not null").groupBy("first").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n"))
    by_link = kept(by_link.join(joined, "first", "left").withColumn("group", F.coalesce("group", "first")), "by-link")
    groups = by_link.groupBy("group").agg(F.min("least").alias("component"), F.sum("n").alias("size"))
    found = by_link.select("first", "group").join(groups, "group").select("first", "component", "size")
    alone = tied.where("first is null").select("node", F.col("node").alias("component"), F.lit(1).cast("long").alias("size"))
    return tied.join(found, "first").select("node", "component", "size").union(alone)
