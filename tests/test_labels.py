"""Labelling by exact string equality with '5'."""

from __future__ import annotations

from collections import Counter

from helpers import bag, fails

from rowsmith.plans.tallies import count_value_profile, label_counts, label_lines, label_rows


def test_label_golden(spark):
    rows = [("Ada", "5"), ("Bo", "500"), ("Cy", "05"), ("Di", "x"), (None, "5"), ("Ed", " 5"), ("Fi", "5.0"), ("Gi", "")]
    df = spark.createDataFrame(rows, "name string, count string")
    assert bag(label_lines(df), "line") == Counter(
        ["Ada, High", "Bo, low", "Cy, low", "Di, low", "null, High", "Ed, low", "Fi, low", "Gi, low"]
    )
    assert bag(label_counts(df)) == Counter({("High", 2, 1): 1, ("low", 6, 6): 1})


def test_null_count_fails(spark):
    df = spark.createDataFrame([("Ada", "5"), ("Ed", None)], "name string, count string")
    fails(lambda: label_rows(df).collect(), "null count")
    fails(lambda: label_rows(df).count(), "null count")
    fails(lambda: label_lines(df).count(), "null count")


def test_count_profile(spark):
    df = spark.createDataFrame([("a", " 5"), ("b", "05"), ("c", "5"), ("d", "-7"), ("e", "x"), ("f", None)], "name string, count string")
    got = {r["count"]: (r.label, r.as_int) for r in count_value_profile(df).collect()}
    assert got == {" 5": ("low", 5), "05": ("low", 5), "5": ("High", 5), "-7": ("low", -7), "x": ("low", None), None: (None, None)}
