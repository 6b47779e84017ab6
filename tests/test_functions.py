"""Column rules: the split rule against the JVM's String.split semantics, value parsers."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import re

from helpers import fails
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.projections import key_by, project_fields, stamp_constant
from rowsmith.sources import inline_keyed_source
from rowsmith.functions import (
    age_value,
    fold_case,
    format_cogroup_line,
    format_delimited_line,
    lenient_amount,
    line_parts,
    normalize_code,
    normalize_name,
    split_fields,
    strict_amount,
    strict_date,
    utc_date,
    utc_hour_start,
)


def jvm_split(line: str) -> list[str]:
    """``line.split(",")`` on the JVM: split at every comma, then drop trailing empty fields."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def test_split_rule_matches_jvm_on_all_short_strings(spark):
    alphabet = ["a", ",", " ", '"']
    lines = ["".join(p) for n in range(0, 6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = {r.value: list(r.f) for r in df.select("value", split_fields("value").alias("f")).collect()}
    for s in lines:
        assert got[s] == jvm_split(s), s


def test_line_kinds(spark):
    rows = ["1,retail,555", "VGT_Datashare_ID,LOB,BTN", "5,retail,", "", ",,,", " ", "4,retail,,x", '"a,b",c']
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    parts = line_parts("value")
    got = {r.value: (r.n, r.wf, r.h, r.d) for r in df.select("value", *[parts[k].alias(a) for k, a in
           [("n_fields", "n"), ("well_formed", "wf"), ("header", "h"), ("data", "d")]]).collect()}
    assert got["1,retail,555"] == (3, True, False, True)
    assert got["VGT_Datashare_ID,LOB,BTN"] == (3, True, True, False)
    assert got["5,retail,"] == (2, False, False, False)
    assert got[""] == (0, False, False, False)
    assert got[",,,"] == (0, False, False, False)
    assert got[" "] == (1, False, False, False)
    assert got["4,retail,,x"][1] is True
    assert got['"a,b",c'] == (3, True, False, True)


def test_delimited_line_prints_null(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(format_delimited_line("x", "y", "z").alias("l")).first().l == "a, null, c"


def test_cogroup_line(spark):
    df = spark.createDataFrame([("key_a", ["Bexa", "Rovi"], [2, 4, 5, 12])], "k string, n array<string>, s array<int>")
    assert df.select(format_cogroup_line("k", "n", "s").alias("l")).first().l == "key_a,Bexa,Rovi,2,4,5,12,"
    empty = spark.createDataFrame([("k", [], [])], "k string, n array<string>, s array<int>")
    assert empty.select(format_cogroup_line("k", "n", "s").alias("l")).first().l == "k,"


def test_age_rule(spark):
    ages = {"30": 30, " 27": 27, "031": 31, "0": 0, "120": 120, "121": None, "29.5": None, "-1": None, "": None,
            "unknown": None, "N/A": None, None: None, "0000000000000000000000042": 42, "99999999999": None, "\t7\t": 7}
    df = spark.createDataFrame([(k,) for k in ages], "age string")
    got = {r.age: r.v for r in df.select("age", age_value("age").alias("v")).collect()}
    assert got == ages


def test_amount_rules(spark):
    df = spark.createDataFrame([(s,) for s in ["1,750", " 900", "450 ", "1200.00", "12.5", "1.234", "x", "", "-3", "+3"]], "s string")
    got = {r.s: (r.lenient, r.strict) for r in df.select("s", lenient_amount("s").alias("lenient"), strict_amount("s").alias("strict")).collect()}
    D = decimal.Decimal
    assert got["1,750"] == (D("1750.00"), None)
    assert got[" 900"] == (D("900.00"), None)
    assert got["1200.00"] == (D("1200.00"), D("1200.00"))
    assert got["12.5"] == (D("12.50"), D("12.50"))
    assert got["1.234"] == (None, None)
    assert got["x"] == (None, None) and got[""] == (None, None)
    assert got["-3"] == (D("-3.00"), D("-3.00"))
    assert got["+3"] == (None, None)


def test_strict_date(spark):
    df = spark.createDataFrame([(s,) for s in ["03-19-2020", "3-19-2020", "02-30-2020", "02-29-2020", "13-01-2020", "x", None]], "s string")
    got = {r.s: r.d for r in df.select("s", strict_date("s").alias("d")).collect()}
    assert got == {"03-19-2020": dt.date(2020, 3, 19), "3-19-2020": None, "02-30-2020": None, "02-29-2020": dt.date(2020, 2, 29),
                   "13-01-2020": None, "x": None, None: None}


def test_utc_buckets_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 1, 1, 23, 30)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        day, hour = df.select(utc_date("t"), F.unix_micros(utc_hour_start("t"))).first()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        day2, hour2 = df.select(utc_date("t"), F.unix_micros(utc_hour_start("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == day2 == dt.date(2026, 1, 1)
    assert hour == hour2


def test_normalizers(spark):
    df = spark.createDataFrame([("  Ann   LEE ", "semi-pro"), ("ann lee", " U 16"), ("STRASSE", "Gold\t"), ("straße", "A-B")], "n string, c string")
    rows = df.select(normalize_name("n").alias("n"), normalize_code("c").alias("c"), fold_case("n").alias("f")).collect()
    assert [r.n for r in rows] == ["ann lee", "ann lee", "strasse", "strasse"]
    assert [r.c for r in rows] == ["SEMI_PRO", "U16", "GOLD", "A_B"]


def test_every_character_folds(spark):
    chars = [chr(i) for i in range(1, 0x110000) if not 0xD800 <= i < 0xE000 and chr(i).isalpha()]
    chars = [c for c in chars if c.casefold() != c or c.lower() != c or c.upper() != c]
    rows = spark.createDataFrame([(c,) for c in chars + ["ΟΔΟΣ", "ıI", "µm"]], "c string").select("c", fold_case("c").alias("f")).collect()
    assert [r.c for r in rows if r.f != r.c.casefold()] == []


def test_jvm_split_helper_is_java_like():
    assert jvm_split("a,b,,") == ["a", "b"]
    assert jvm_split(",,555") == ["", "", "555"]
    assert re.split(",", "a,,b") == jvm_split("a,,b")


def test_inline_keyed_source_keeps_repeats(spark):
    # Literal pairs made up for the test.
    df = inline_keyed_source(spark, [("key1", 2), ("key1", 2), ("key2", 12)], T.IntegerType())
    assert sorted(tuple(r) for r in df.collect()) == [("key1", 2), ("key1", 2), ("key2", 12)]


def test_key_by_and_stamp(spark):
    df = spark.createDataFrame([("Ann", None, "1", "A"), ("Bo", "3", "2", None)], "name string, age string, phone string, category string")
    keyed = key_by(df.where("category IS NOT NULL"), "category", ["name", "age", "phone"])
    assert [tuple(r) for r in keyed.collect()] == [("A", "Ann, null, 1")]
    fails(lambda: key_by(df, "category", ["name"]).collect(), "null category")
    assert project_fields(df, ["phone", "name"]).columns == ["phone", "name"]
    assert {r.d for r in stamp_constant(df, "d", "03-19-2020").collect()} == {"03-19-2020"}


def test_values_may_not_end_in_a_line_end(spark):
    from rowsmith.functions.values import plain_integer_text, strict_amount

    df = spark.createDataFrame([("700\n",), ("12.50\r",), ("700",)], "v string")
    got = df.select(plain_integer_text("v"), strict_amount("v").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(False, False), (False, False), (True, True)]


def test_empty_phone_counts_as_a_phone(spark):
    from rowsmith.plans.roster import approx_distinct_phones_by_category

    players = spark.createDataFrame([("a", "1", p, "A") for p in ("", "x", "y", "y", None)], "name string, age string, phone string, category string")
    assert approx_distinct_phones_by_category(players).first()["approx_phones"] == 3
