"""Temperature mixing: choose how much each source contributes, then realise it block by block.

A source with share p of all tokens gets a weight in proportion to ``p ** exponent``. Exponent 1
keeps the natural shares and 0 makes all sources equal. The search takes the smallest exponent
(the most even mixture) that keeps within a repetition limit, or that brings the entropy of the
weights down to a target. Each step evaluates several exponents in one aggregate over the table of
source totals, so the number of sources does not matter.

Weights become token budgets. A budget is spent in epochs: whole passes over the source and at last
a part of one. Every epoch has its own permutation, cut into blocks of about equal tokens, and the
last epoch ends inside one block at the document where the budget is spent. Only that block is
ordered document by document; everything else uses block totals, so a source that holds a third of
all rows is never gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rowsmith.llm import textbytes
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.session import new_work_dir, ship_library
from rowsmith.sources import ParquetTables

BLOCK_TOKENS = 1 << 20
MAX_REPETITION = 4.0
SEARCH_POINTS = 15
SEARCH_ROUNDS = 7


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text; none for null."""
    counts = [np.bincount(textbytes.words(data, at)[2], minlength=len(at) - 1) for _, data, at in textbytes.blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0), pa.int64())


def identity() -> Column:
    """A hash that names a document in every permutation."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def measure(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, n_tokens, identity)`` of each document, written once."""
    ship_library(docs.sparkSession)
    path = new_work_dir(docs.sparkSession, "mixing-sizes")
    docs.select("doc_id", "source", count_words(F.col("text").cast("string")).alias("n_tokens"), identity().alias("identity")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _outcomes(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """``(repetition, entropy)`` for each exponent. Repetition is what the most repeated source gets
    when the least repeated one is used once."""
    share, wanted = F.col("share"), []
    for i, x in enumerate(exponents):
        raw = F.pow(share, F.lit(x))
        per_token = F.pow(share, F.lit(x - 1))
        wanted += [
            (F.max(per_token) / F.min(per_token)).alias(f"repetition{i}"),
            (F.log(F.sum(raw)) - F.sum(raw * F.log(raw)) / F.sum(raw)).alias(f"entropy{i}"),
        ]
    row = totals.where(share > 0).agg(*wanted).first()
    return [(row[f"repetition{i}"] or 1.0, row[f"entropy{i}"] or 0.0) for i in range(len(exponents))]


def find_exponent(totals: DataFrame, max_repetition: float | None = MAX_REPETITION, target_entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] within the repetition limit and with no more than the target
    entropy (natural logarithm); 1 if none is. ``totals`` has each source's ``share`` of all tokens."""
    low, high = 0.0, 1.0

    def fits(outcome: tuple[float, float]) -> bool:
        repetition, entropy = outcome
        return (max_repetition is None or repetition <= max_repetition) and (target_entropy is None or entropy <= target_entropy)

    if fits(_outcomes(totals, [low])[0]):
        return low
    for _ in range(SEARCH_ROUNDS):
        step = (high - low) / (SEARCH_POINTS + 1)
        points = [low + step * (i + 1) for i in range(SEARCH_POINTS)]
        good = [fits(o) for o in _outcomes(totals, points)]
        first = good.index(True) if True in good else SEARCH_POINTS
        low, high = (points[first - 1] if first else low), (points[first] if first < SEARCH_POINTS else high)
    return high


def plan_sources(sizes: DataFrame, max_repetition: float | None = MAX_REPETITION, target_entropy: float | None = None,
                 budget_tokens: int | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per source: its weight, whole epochs, number of blocks and, for the last epoch, the
    highest permutation hash that the budget reaches (``reach``, null if nothing is left for it).

    Without ``budget_tokens`` the budget is the least that uses every document once.
    """
    spark = sizes.sparkSession
    path = new_work_dir(spark, "mixing-totals")
    sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).write.parquet(path)
    totals = spark.read.parquet(path)
    corpus = totals.agg(F.sum("tokens")).first()[0] or 0
    totals = totals.withColumn("share", F.col("tokens") / F.lit(float(max(corpus, 1))))
    exponent = find_exponent(totals, max_repetition, target_entropy)
    raw = F.pow("share", F.lit(exponent))
    norm, least = totals.where("share > 0").agg(F.sum(raw), F.min(raw / F.col("share"))).first()
    budget = float(budget_tokens) if budget_tokens is not None else corpus * (norm or 1.0) / (least or 1.0)
    weight = F.when(F.col("share") > 0, raw / F.lit(norm or 1.0)).otherwise(0.0)
    # Rounding keeps an exact number of epochs from losing its last document.
    tokens_due = F.round(F.col("weight") * F.lit(budget)).cast("long")
    plan = (
        totals.withColumn("weight", weight)
        # A source without a single token has no share to scale; its documents are used once.
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(tokens_due / F.greatest("tokens", F.lit(1)))).otherwise(1))
        .withColumn("rest", F.when(F.col("tokens") > 0, tokens_due - F.col("epochs") * F.col("tokens")).otherwise(0))
        .withColumn("blocks", F.ceil((F.col("tokens") + 1) / F.lit(block_tokens)).cast("long"))
        .select("source", "weight", "epochs", "rest", "blocks")
    )
    spent = _with_plan(sizes.where("n_tokens > 0"), plan).where("rest > 0").withColumn("hash", permuted(F.col("epochs"))).withColumn("block", block_of(F.col("hash")))
    so_far = F.sum("block_tokens").over(Window.partitionBy("source").orderBy("block"))
    last_block = (
        spent.groupBy("source", "block", "rest").agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("before", so_far - F.col("block_tokens"))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("block_tokens") >= F.col("rest")))
        .select(F.col("source").alias("last_source"), F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("left"))
    )
    in_order = F.sum("n_tokens").over(Window.partitionBy("source", "block").orderBy("hash"))
    reach = (
        spent.join(broadcast_if_small(last_block), F.col("source").eqNullSafe(F.col("last_source")) & (F.col("block") == F.col("last_block")))
        .withColumn("used", in_order - F.col("n_tokens")).where(F.col("used") < F.col("left"))
        .groupBy("source").agg(F.max("hash").alias("reach")).withColumnRenamed("source", "reached")
    )
    done = new_work_dir(spark, "mixing-plan")
    plan.join(reach, F.col("source").eqNullSafe(F.col("reached")), "left").drop("reached", "rest").write.parquet(done)
    return spark.read.parquet(done)


def permuted(epoch: Column) -> Column:
    """A document's place in the permutation of an epoch, as a hash."""
    return F.xxhash64(F.col("identity"), epoch)


def block_of(place: Column) -> Column:
    """The block a place falls in; blocks follow each other in the order of places."""
    return F.floor((place / F.lit(2.0**64) + 0.5) * F.col("blocks")).cast("long")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnRenamed("source", "plan_source")
    return docs.join(broadcast_if_small(named), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def realise(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with ``source`` and ``identity``) once per use, with its ``epoch``, ``block`` and
    ``due``: the fraction of the mixture at which the block's turn comes. Reading by ``due`` gives
    every stretch of the mixture the planned weights."""
    in_last = F.coalesce((permuted(F.col("epochs")) <= F.col("reach")).cast("int"), F.lit(0))
    uses = F.col("epochs") + in_last
    length = F.col("epochs") + F.when(F.col("reach").isNull(), 0.0).otherwise(F.col("reach") / F.lit(2.0**64) + 0.5)
    return (
        _with_plan(docs, plan).withColumn("uses", uses).where("uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("uses") - 1)))
        .withColumn("block", block_of(permuted(F.col("epoch"))))
        .withColumn("due", (F.col("epoch") + F.col("block") / F.col("blocks")) / length)
        .drop("uses", "epochs", "reach", "blocks", "weight")
    )


def mix_documents(docs: DataFrame, **targets) -> DataFrame:
    """The rows of ``docs`` as often as the mixture uses them, with all their columns.

    ``targets`` are those of ``plan_sources``. ``docs`` needs ``doc_id``, ``text`` and ``source``;
    null is a source of its own, a null or empty text has no tokens, and equal rows are used equally
    often. An empty table stays empty.
    """
    columns = docs.columns
    plan = plan_sources(measure(docs), **targets)
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), "source", identity().alias("identity"))
    return realise(own, plan).select("row.*")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents, sources repeated at most four times.

    One row per use: ``(doc_id, source, n_tokens, epoch, block, due)``.
    """
    sizes = measure(ParquetTables(spark, tables_dir)("documents"))
    return realise(sizes, plan_sources(sizes)).select("doc_id", "source", "n_tokens", "epoch", "block", "due")
