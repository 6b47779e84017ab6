"""Keyed value lists: ``kv_names(key, value string)`` and ``kv_scores(key, value int)``.

Keys repeat many times, each table has keys the other lacks, and one key may hold a large share
of both tables. Everything here is either a partial aggregate per key or works on per-key bags
``(key, value, multiplicity)``, so a hot key never has to fit in one task as raw rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.text import format_cogroup_line
from rowsmith.functions.values import fold_case
from rowsmith.operators.grouping import cogroup, explode_group
from rowsmith.operators.udf import apply_cogrouped
from rowsmith.sources import ParquetTables


def cogroup_names_scores(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    """``(key, names, scores)``: all values of each side per key, sorted, repeats kept."""
    return cogroup(kv_names, kv_scores, "key", "value", "value", "names", "scores")


def cogroup_lines(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    """``key,name...,score...,`` per key: names in binary order, scores in numeric order."""
    g = cogroup_names_scores(kv_names, kv_scores)
    return g.select(format_cogroup_line("key", "names", "scores").alias("line"))


def names_with_score_counts(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    """Each kv_names row with the number of kv_scores rows of its key."""
    return explode_group(kv_names, kv_scores, "key", "value", "scores")


def _side_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("key").agg(F.count(F.lit(1)).alias(name))


def cogroup_key_stats(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    """Per key: name rows, score rows and distinct names (zeros where a side lacks the key)."""
    per_value = kv_names.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    names = per_value.groupBy("key").agg(F.sum("n").alias("names"), F.count("value").alias("distinct_names"))
    joined = names.join(_side_counts(kv_scores, "scores"), "key", "full")
    return joined.select(
        "key",
        F.coalesce("names", F.lit(0)).alias("names"),
        F.coalesce("scores", F.lit(0)).alias("scores"),
        F.coalesce("distinct_names", F.lit(0)).alias("distinct_names"),
    )


def kv_score_stats(kv_scores: DataFrame) -> DataFrame:
    """Count, 64-bit sum, min, max and mean of the scores of each key."""
    total = F.sum(F.col("value").cast("bigint"))
    return kv_scores.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        total.alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).withColumn("mean", F.col("total").cast("double") / F.col("n"))


def _key_totals(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    keys = kv_names.select("key").unionByName(kv_scores.select("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("values"))


def kv_top_keys(kv_names: DataFrame, kv_scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most values across both lists (ties by key), ranked 1..k.

    The per-key totals are a partial aggregate; ``orderBy(...).limit(k)`` becomes a per-partition
    top-k with a final merge, so nothing is globally sorted.
    """
    top = _key_totals(kv_names, kv_scores).orderBy(F.col("values").desc(), F.col("key").asc()).limit(k)
    # The window below sees only the k rows left after the limit.
    order = Window.orderBy(F.col("values").desc(), F.col("key").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "key", "values")


def kv_keys_one_side(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    """Keys present in exactly one of the two lists, which side, and that side's row count."""
    joined = _side_counts(kv_names, "names").join(_side_counts(kv_scores, "scores"), "key", "full")
    one = joined.where(F.col("names").isNull() | F.col("scores").isNull())
    return one.select(
        "key",
        F.when(F.col("scores").isNull(), F.lit("names")).otherwise(F.lit("scores")).alias("side"),
        F.coalesce("names", "scores").alias("values"),
    )


def kv_name_dedupe(kv_names: DataFrame) -> DataFrame:
    """Per key: rows, distinct names exactly and after case folding, and their difference."""
    per_value = kv_names.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy("key").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct_exact"),
        F.count_distinct(fold_case("value")).alias("distinct_folded"),
    )
    return g.withColumn("variants", F.col("distinct_exact") - F.col("distinct_folded"))


def approx_heavy_keys(kv_names: DataFrame, kv_scores: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all values, with their counts.

    Counts are exact at every size: keys are counted per task before the shuffle, so a hot key sends
    one row per task.
    """
    n_total = kv_names.count() + kv_scores.count()
    counts = _key_totals(kv_names, kv_scores).withColumnRenamed("values", "approx_values")
    return counts.where(F.col("approx_values") >= F.lit(share * n_total))


def approx_score_quantiles(kv_scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles of the scores of every key.

    ``percentile_approx`` merges fixed-size summaries, so the hot key needs no more memory than
    any other; the rank error is at most n / accuracy.
    """
    g = kv_scores.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return g.select("key", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


# Output of the per-key summary used to demonstrate user functions over cogroups.
KEY_SUMMARY_SCHEMA = "key string, names bigint, scores bigint, top_name string, score_span bigint"


def key_summary(key, names: pa.Table, scores: pa.Table) -> list[tuple]:
    """Per key: value counts of both sides, the most frequent name (ties to the smallest) and the
    spread of the scores (null without scores). Plain Python over the small value bags."""
    name_values, name_counts = names.column("value").to_pylist(), names.column("n").to_pylist()
    score_values, score_counts = scores.column("value").to_pylist(), scores.column("n").to_pylist()
    top = min(zip(name_values, name_counts), key=lambda vn: (-vn[1], vn[0]))[0] if name_values else None
    span = (max(score_values) - min(score_values)) if score_values else None
    return [(key, sum(name_counts), sum(score_counts), top, span)]


def cogrouped_key_summary(kv_names: DataFrame, kv_scores: DataFrame) -> DataFrame:
    """``key_summary`` applied to every key of either list through ``apply_cogrouped``."""
    return apply_cogrouped(kv_names, kv_scores, "key", "value", "value", key_summary, KEY_SUMMARY_SCHEMA)


def _t(spark: SparkSession, tables_dir: str) -> ParquetTables:
    return ParquetTables(spark, tables_dir)


def run_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cogroup_names_scores(t("kv_names"), t("kv_scores"))


def run_explode_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return names_with_score_counts(t("kv_names"), t("kv_scores"))


def run_cogroup_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cogroup_key_stats(t("kv_names"), t("kv_scores"))


def run_kv_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_score_stats(_t(spark, tables_dir)("kv_scores"))


def run_kv_top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kv_top_keys(t("kv_names"), t("kv_scores"))


def run_kv_keys_one_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kv_keys_one_side(t("kv_names"), t("kv_scores"))


def run_kv_name_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_name_dedupe(_t(spark, tables_dir)("kv_names"))


def run_approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return approx_heavy_keys(t("kv_names"), t("kv_scores"))


def run_approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_score_quantiles(_t(spark, tables_dir)("kv_scores"))


def run_apply_cogrouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cogrouped_key_summary(t("kv_names"), t("kv_scores"))


def run_format_cogroup_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cogroup of the two keyed lists formatted as comma-terminated lines."""
    t = _t(spark, tables_dir)
    return cogroup_lines(t("kv_names"), t("kv_scores"))
