"""Service history, moves between lines of business, and the typed load. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import LINES, plan
from pyspark.sql import functions as F

from rowsmith.functions.text import split_quoted_fields, well_quoted
from rowsmith.operators import crowding
from rowsmith.operators.sequences import with_previous
from rowsmith.plans import history, typed_lines

RECORDS = "IngestionDate string, VGT_Datashare_ID string, LOB string, BTN string"
UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def naive(time):
    return time and time.astimezone(UTC).replace(tzinfo=None)


@pytest.mark.parametrize("most", [1000, 150, 1])
def test_previous_row_of_crowded_and_other_keys(spark, monkeypatch, most):
    monkeypatch.setattr(crowding, "MOST_ROWS", most)
    pick = random.Random(2)
    rows = [(pick.choice(["a", "a", "a", "b", None]), pick.choice([None, *range(40)]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, at int, n int")
    got = {(r.key, r.n): r.previous and r.previous.n for r in with_previous(df, "key", F.floor(F.col("at") / 7), ["at", "n"], ["n"]).collect()}
    want = {}
    for key in "ab":
        order = [n for _, _, n in sorted((r for r in rows if r[0] == key), key=lambda r: (-1 if r[1] is None else r[1], r[2]))]
        want |= {(key, n): before for before, n in zip([None, *order], order, strict=False)}
    assert got == want


def test_history_shuffles_each_sighting_once(spark):
    records = spark.createDataFrame([("01-02-2026", "v1", "Voice", "b1")], RECORDS)
    lines = spark.createDataFrame([("f", 1, "v1,Voice,b1", at(2))], LINES)
    assert plan(history.service_versions(records, lines)).count("Exchange") == 1


def test_service_history(spark, scratch):
    records = spark.createDataFrame([
        ("01-02-2026", "v1", "Voice", "b1"), ("01-02-2026", "v1", "Voice", "b1"), ("soon", "v1", "Data", "b0"),
        ("01-02-2026", "v1", "Data", "b1"), ("01-02-2026", "VGT_Datashare_ID", "LOB", "BTN"), ("01-01-2026", "v3", "Voice", ""),
    ], RECORDS)
    lines = spark.createDataFrame([
        ("f", 1, "v1,Voice,b1", at(2)), ("f", 1, "v1,Voice,b1", at(2)), ("f", 2, "v1,voice,b1,,", at(3)), ("e", 9, "v1,Voice,b1,x", at(3)),
        ("f", 3, "v2,Voice,b9", at(1)), ("f", 4, "v2,Voice,,", at(1)), ("f", 0, "VGT_Datashare_ID,LOB,BTN", at(1)),
    ], LINES)
    got = history.service_history(records, lines, "history_test", f"{scratch}/history")
    assert spark.read.table("history_test").count() == 6
    rows = [(r.id, r.version, r.LOB, r.BTN, r.valid_from, r.valid_to, r.current) for r in got.orderBy("id", "version").collect()]
    local = {t: spark.createDataFrame([(t,)], "t timestamp").first().t for t in (at(1), at(2), at(3))}
    assert rows == [
        ("v1", 1, "Data", "b0", None, local[at(2)], False), ("v1", 2, "Data", "b1", local[at(2)], local[at(2)], False),
        ("v1", 3, "Voice", "b1", local[at(2)], local[at(3)], False), ("v1", 4, "voice", "b1", local[at(3)], None, True),
        ("v2", 1, "Voice", "b9", local[at(1)], None, True), ("v3", 1, "Voice", "", local[at(1)], None, True),
    ]


def test_one_id_with_most_lines_moves_between_lines_of_business(spark):
    pick = random.Random(4)
    lobs = ["voice", " VOICE ", "Data", "n/a", "", "TV"]
    rows = [("f", i, f"{'hot' if i % 3 else f'v{i % 50}'},{pick.choice(lobs)},b", at(1) + dt.timedelta(hours=i % 1500)) for i in range(6000)]
    named: dict[str, list] = {}
    for _, i, value, landed in sorted(rows, key=lambda r: (r[3], r[1])):
        service, lob, _ = value.split(",")
        if lob.strip().upper() not in ("", "N/A"):
            named.setdefault(service, []).append((lob.strip().upper(), landed.date().replace(day=1)))
    want: dict[tuple, list] = {}
    for service, seen in named.items():
        for (before, _), (lob, month) in zip(seen, seen[1:], strict=False):
            if before != lob:
                want.setdefault((month, before, lob), []).append(service)
    got = history.lob_moves(spark.createDataFrame(rows + rows[::7], LINES))
    assert {tuple(r) for r in got.collect()} == {(*k, len(v), len(set(v))) for k, v in want.items()}


@pytest.mark.parametrize(("line", "fields"), [
    ('a,b,c', ["a", "b", "c"]), ('"a,b",c', ["a,b", "c"]), ('"a""b","",x', ['a"b', "", "x"]), ('""""', ['"']), ('"",,""', []), ('a,"",', ["a"]), ("", []), (",,a", ["", "", "a"]),
    ('"\x01c",\x01m,"\x01,"', ["\x01c", "\x01m", "\x01,"]), (' "a"', None), ('"a" ,b', None), ('a"b', None), ('"a', None), ('a,"b""', None), ('"a""', None), ('"a"b"c"', None), ('"a",,"b"', ["a", "", "b"]),
    ('"' + 'x""' * 20000 + '",y', ['x"' * 20000, "y"]), ('"line\nend",é', ["line\nend", "é"]), (None, None), ('"""",""","""', ['"', '","']),
])
def test_quoted_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "value string").select(well_quoted("value").alias("ok"), split_quoted_fields("value").alias("fields")).first()
    assert (row.fields if row.ok else None) == fields


def test_typed_load_keeps_every_line(spark, scratch):
    values = {
        1: "v1,Voice,b1,01-31-2026,12.50,fine", 2: 'v1,"Voice, old",b1,,-3,"he said ""no"""', 3: "v1,Voice,b1,02-30-2026", 4: "v1,Voice,b1,,1e5", 5: "v1,Voice,b1,,1234567890123", 6: "v1,Voice",
        7: 'v1,"Voice', 8: "VGT_Datashare_ID,LOB,BTN", 9: "", 10: "v1,Voice,b1,1-31-2026,x", 11: "v1, ,b1,,123456789012.99,,more", 12: '"VGT_Datashare_ID",a,b', 13: "VGT_Datashare_ID,a", 14: "v1,a,b,,-", 15: "v1,a,b,,1.",
    }
    lines = spark.createDataFrame([("f", i, v, at(1)) for i, v in [*values.items(), (1, values[1])]], LINES)
    got = {r.line_no: tuple(r)[2:] for r in typed_lines.load_typed_lines(lines, "typed_test", "typed_test_quarantine", f"{scratch}/typed").collect()}
    assert {i: r[0] for i, r in got.items()} == {
        1: "loaded", 2: "loaded", 3: "bad_date", 4: "bad_amount", 5: "bad_amount", 6: "too_few_fields", 7: "bad_quotes", 9: "too_few_fields", 10: "bad_date", 11: "loaded", 13: "too_few_fields", 14: "bad_amount", 15: "bad_amount"}
    assert got[2][1:4] == ("v1", "Voice, old", "b1") and got[2][4] is None and str(got[2][5]) == "-3.00" and got[2][6] == 'he said "no"'
    assert all(v is None for i in (3, 4, 6, 7) for v in got[i][1:])
    assert {r.line_no for r in spark.read.table("typed_test").collect()} == {1, 2, 11}
    assert {(r.line_no, r.value, r.reason) for r in spark.read.table("typed_test_quarantine").collect()} == {(i, values[i], r[0]) for i, r in got.items() if r[0] != "loaded"}
    assert "Python" not in plan(typed_lines.type_lines(lines))
