"""Cogroup, explode-group and the keyed-list reports."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from helpers import bag, plan

from rowsmith.operators.udf import apply_cogrouped
from rowsmith.sources import ParquetTables
from rowsmith.plans.keyed import (
    approx_heavy_keys,
    cogroup_lines,
    cogroup_names_scores,
    cogrouped_key_summary,
    kv_top_keys,
    names_with_score_counts,
)

NAMES = "key string, value string"
SCORES = "key string, value int"


def kv(spark, names, scores):
    return spark.createDataFrame(names, NAMES), spark.createDataFrame(scores, SCORES)


BASE_NAMES = [("key1", "Tendulkar"), ("key1", "Dravid"), ("key2", "Gilippse")]
BASE_SCORES = [("key1", 2), ("key1", 3), ("key1", 4), ("key1", 5), ("key2", 12)]


def test_cogroup_golden(spark):
    n, s = kv(spark, BASE_NAMES + [("key3", "Solo")], BASE_SCORES + [("key4", 12), ("key4", 2), ("key4", 2)])
    assert bag(cogroup_lines(n, s), "line") == Counter(
        ["key1,Dravid,Tendulkar,2,3,4,5,", "key2,Gilippse,12,", "key3,Solo,", "key4,2,2,12,"]
    )
    rows = {r.key: (list(r.names), list(r.scores)) for r in cogroup_names_scores(n, s).collect()}
    assert rows["key3"] == (["Solo"], [])
    assert rows["key4"] == ([], [2, 2, 12])


def test_cogroup_sorts_numerically_and_binary(spark):
    n, s = kv(spark, [("k", "b"), ("k", "B"), ("k", "a"), ("k", "b")], [("k", 12), ("k", -3), ("k", 2), ("k", 0)])
    assert bag(cogroup_lines(n, s), "line") == Counter(["k,B,a,b,b,-3,0,2,12,"])


def test_cogroup_law_and_hot_key(spark):
    names = [("hot", f"n{i % 7}") for i in range(500)] + [("cold", "x")]
    scores = [("hot", i % 11) for i in range(700)] + [("other", 1)]
    n, s = kv(spark, names, scores)
    rows = cogroup_names_scores(n, s).collect()
    assert sum(len(r.names) for r in rows) == len(names)
    assert sum(len(r.scores) for r in rows) == len(scores)


def test_cogroup_needs_no_join(spark):
    n, s = kv(spark, BASE_NAMES, BASE_SCORES)
    text = plan(cogroup_lines(n, s))
    assert "Join" not in text
    assert "PythonUDF" not in text


def test_explode_group(spark):
    n, s = kv(spark, BASE_NAMES + [("key3", "Solo"), ("key1", "Dravid")], BASE_SCORES + [("key4", 1)])
    assert bag(names_with_score_counts(n, s)) == Counter({
        ("key1", "Tendulkar", 4): 1, ("key1", "Dravid", 4): 2, ("key2", "Gilippse", 1): 1, ("key3", "Solo", 0): 1,
    })


def test_user_function_over_cogroups_equals_builtin(spark, data_root):
    t = ParquetTables(spark, f"{data_root}/sf0.001")
    got = {r.key: tuple(r) for r in cogrouped_key_summary(t("kv_names"), t("kv_scores")).collect()}
    n, s = t("kv_names").collect(), t("kv_scores").collect()
    keys = {r.key for r in n} | {r.key for r in s}
    for k in keys:
        names = Counter(r.value for r in n if r.key == k)
        scores = [r.value for r in s if r.key == k]
        top = min(names.items(), key=lambda kv_: (-kv_[1], kv_[0]))[0] if names else None
        span = (max(scores) - min(scores)) if scores else None
        assert got[k] == (k, sum(names.values()), len(scores), top, span)


def test_top_keys_ties_by_key(spark):
    n, s = kv(spark, [("b", "x"), ("a", "x"), ("c", "x"), ("c", "y")], [("d", 1)])
    assert [tuple(r) for r in kv_top_keys(n, s, k=3).collect()] == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]


def test_heavy_keys_are_counted_exactly(spark, data_root):
    t = ParquetTables(spark, f"{data_root}/sf0.01")
    n, s = t("kv_names"), t("kv_scores")
    counts = Counter(r.key for r in n.select("key").collect()) + Counter(r.key for r in s.select("key").collect())
    total = sum(counts.values())
    got = {r.key: r.approx_values for r in approx_heavy_keys(n, s).collect()}
    assert got == {k: c for k, c in counts.items() if c >= 0.01 * total}


def test_cogroup_hook_accepts_arrow_tables_and_empty_results(spark):
    n, s = kv(spark, BASE_NAMES + [("key3", "Solo")], BASE_SCORES + [("key4", 7), ("key4", 7)])

    def expand(key, names, scores):
        if key == "key2":
            return []
        raw = [v for v, c in zip(scores.column("value").to_pylist(), scores.column("n").to_pylist()) for _ in range(c)]
        return pa.table({"key": [key] * len(raw), "score": raw}, schema=pa.schema([("key", pa.string()), ("score", pa.int32())]))

    out = apply_cogrouped(n, s, "key", "value", "value", expand, "key string, score int")
    assert bag(out) == Counter({("key1", 2): 1, ("key1", 3): 1, ("key1", 4): 1, ("key1", 5): 1, ("key4", 7): 2})
