"""Pay sheet, budget, statements, audits and repairs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from helpers import LINES, PLAYER, RATE_CARD, TEAM, bag, plan
from pyspark.sql import functions as F

from rowsmith.operators import crowding
from rowsmith.operators.sequences import with_position
from rowsmith.plans import billing, payroll
from rowsmith.sinks import create_parquet_table

RECORDS = "IngestionDate string, VGT_Datashare_ID string, LOB string, BTN string"
UTC = dt.timezone.utc
RATES = [("A", "1,000"), ("A", " 1000.00 "), ("B", "5"), ("B", "6"), ("C", "free"), ("D", None)]
TEAMS = [("1", "Rome", "x"), ("1", "Rome", "x"), ("2", "Rome", "x"), ("2", "Rome", "y"), ("3", "Rome", "x"), ("3", "Oslo", "x"), ("4", None, "x"), ("4", None, None)]


def at(month, day=1):
    return dt.datetime(2026, month, day, tzinfo=UTC)


def test_pay_sheet_holds_back_disputed_players(spark, scratch):
    players = spark.createDataFrame([("a", "1", "1", "A"), ("a", "1", "1", "A"), (None, None, "2", "A"), ("b", "1", "3", "A"), ("c", "1", "1", "B"), ("d", "1", "9", "Z")], PLAYER)
    sheet = payroll.pay_sheet(players, spark.createDataFrame(TEAMS, TEAM), spark.createDataFrame(RATES, RATE_CARD))
    rows = payroll.write_pay_sheet(sheet, "sheet_test", "held_back_test", f"{scratch}/sheet")
    paid, thousand = [("a", "1", "1", "A"), (None, None, "2", "A")], Decimal("1000.00")
    assert bag(spark.read.table("sheet_test")) == {(*p, "Rome", thousand): 1 for p in paid}
    assert bag(spark.read.table("held_back_test")) == {("b", "1", "3", "A", None, thousand): 1, ("c", "1", "1", "B", "Rome", None): 1, ("d", "1", "9", "Z", None, None): 1}
    assert {r.name for r in rows.where("complete").collect()} == {"a", None} and rows.count() == 5


def test_pay_sheet_without_players_gives_two_empty_tables(spark, scratch):
    sheet = payroll.pay_sheet(spark.createDataFrame([], PLAYER), spark.createDataFrame([], TEAM), spark.createDataFrame([], RATE_CARD))
    assert payroll.write_pay_sheet(sheet, "no_sheet_test", "none_held_back_test", f"{scratch}/sheet").count() == 0


def test_budget_levels_have_the_same_totals(spark):
    players = spark.createDataFrame([(f"p{i}", None, str(i % 6), "ABCDZ"[i % 5]) for i in range(200)], PLAYER)
    budget = payroll.team_budget(players.union(players), spark.createDataFrame(TEAMS, TEAM), spark.createDataFrame(RATES, RATE_CARD)).collect()
    for level in ("team", "city", "all"):
        rows = [r for r in budget if r.level == level]
        assert [sum(r[c] for r in rows) for c in ("players", "unpriced", "budget")] == [200, 160, 40000]
    assert {(r.city, r.team) for r in budget if r.level == "team"} == {("Rome", "x"), ("Rome", None), (None, "x"), (None, None)}


def test_budget_of_crowded_and_other_phones(spark, monkeypatch):
    people = [(f"p{i}", None, "1" if i % 3 else str(i % 7), "AD"[i % 2]) for i in range(90)]
    players = spark.createDataFrame([*people, *people[:20], (None, None, None, "A"), ("p", "1", "9", None)], PLAYER)
    tables = players, spark.createDataFrame([*TEAMS, *[("5", "Bern", "z")] * 30, (None, "Rome", "x")], TEAM), spark.createDataFrame(RATES, RATE_CARD)
    budget = payroll.team_budget(*tables)
    # One shuffle for each large table, and one each for the rates and the totals.
    assert plan(budget).count("Exchange hashpartitioning") == 4
    want = bag(budget)
    assert {k[3] for k in want if k[0] == "all"} == {92}
    for most in (20, 0):
        monkeypatch.setattr(crowding, "MOST_ROWS", most)
        assert bag(payroll.team_budget(*tables)) == want


def test_roster_cleanup_merges_nothing_the_second_time(spark):
    players = spark.createDataFrame([("Ann  Lee", "1", "1", "A"), (" ann lee", "1", "1", "A"), ("Ann Lee", "1", None, "A"), (None, "1", "1", "A"), (None, "1", "1", "A"), ("", "1", "1", "A")], PLAYER)
    clean = payroll.cleaned_roster(players)
    assert sorted(r.copies for r in clean.collect()) == [1, 1, 2, 2]
    assert {r.copies for r in payroll.cleaned_roster(clean.select("name", "age", "phone", "category")).collect()} == {1}


def test_directory_keeps_every_row_of_disputed_phones(spark):
    rows = [*TEAMS, ("3", "Oslo", "x"), ("5", None, "x"), ("5", "Rome", "x")]
    once = payroll.resolved_team_rows(spark.createDataFrame(rows, TEAM))
    got = bag(once)
    assert {k: n for k, n in got.items() if k[0] in "35"} == {("3", "Rome", "x"): 1, ("3", "Oslo", "x"): 2, ("5", None, "x"): 1, ("5", "Rome", "x"): 1}
    assert sorted((k[0], k[1], n) for k, n in got.items() if k[0] in "124") == [("1", "Rome", 1), ("2", "Rome", 1), ("4", None, 1)]
    assert bag(payroll.resolved_team_rows(once)) == got


def test_quartiles_are_exact_for_small_large_and_many_values(spark):
    pick = random.Random(7)
    groups = {"hot": [pick.randrange(-10**5, 10**6) for _ in range(5000)], "one": [7], "two": [-5, 5], "wide": [pick.choice((-1, 1)) * 10 ** pick.randrange(14) for _ in range(301)], "same": [100] * 40 + [99]}
    rows = [(k, Decimal(v) / 100) for k, vs in groups.items() for v in vs]
    got = {r.key: (r.q1, r.q3) for r in billing.quartiles(spark.createDataFrame(rows, "key string, value decimal(14,2)"), "key", "value").collect()}
    assert got == {k: tuple(Decimal(sorted(vs)[-(-q * len(vs) // 4) - 1]) / 100 for q in (1, 3)) for k, vs in groups.items()}


def test_charges_outside_the_usual_range(spark):
    usual = [("f", i, f"v{i},{' tv ' if i % 2 else 'TV'},b,,{10 + i % 5}", at(1)) for i in range(40)]
    # Quartiles 11 and 13, so charges from 5 to 19 are usual.
    rest = {50: "v,Tv,b,,19.01", 51: "v,TV,,,-3", 52: "v,TV,b,,1234567890123", 53: "v,TV,b,,19", 54: "v,Data,b,,99"}
    lines = usual + [("f", i, value, at(1)) for i, value in rest.items()]
    got = billing.charge_outliers(spark.createDataFrame(lines + lines[-5:], LINES)).collect()
    assert {(r.line_no, r.lob, r.BTN, r.q1, r.q3) for r in got} == {(50, "TV", "b", 11, 13), (51, "TV", "", 11, 13)}


def test_monthly_statements(spark, scratch):
    lines = [("f", 1, "v,TV,b,01-31-2026,10.50", at(2)), ("f", 1, "v,TV,b,01-31-2026,10.50", at(2)), ("f", 2, "v,TV,b,02-01-2026,-1", at(2, 28)), ("f", 3, "v,TV,b,02-30-2026,4", at(3)), ("f", 4, "v,TV,,01-01-2026,4", at(3)), ("f", 5, "v,TV,b,,x", at(4))]
    got = billing.write_monthly_statements(spark.createDataFrame(lines, LINES), "statements_test", f"{scratch}/statements").orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [(dt.date(2026, 2, 1), 2, Decimal("9.50"), Decimal("10.50"), Decimal("9.50")), (dt.date(2026, 3, 1), 1, 4, 0, Decimal("13.50"))]


def test_positions_run_on_across_parts(spark):
    rows = [(k, pick, i) for i, (k, pick) in enumerate((k, random.Random(i).choice([None, *range(9)])) for i, k in enumerate("aab" * 60))]
    got = with_position(spark.createDataFrame(rows, "key string, at int, n int"), "key", F.floor(F.col("at") / 3), ["at", "n"]).collect()
    for key in "ab":
        order = sorted((r for r in rows if r[0] == key), key=lambda r: (-1 if r[1] is None else r[1], r[2]))
        assert [r.n for r in sorted((r for r in got if r.key == key), key=lambda r: r.position)] == [r[2] for r in order]
        assert {r.position for r in got if r.key == key} == set(range(1, len(order) + 1))


def test_repair_fills_only_agreed_numbers_and_settles(spark, scratch):
    records = [("d", "v1", "TV", ""), ("d", "v1", "TV", "b1"), ("d", "v2", "TV", " "), ("d", "v3", "TV", ""), ("d", "v3", "TV", ""), ("d", "v4", "TV", None), ("d", "v4", "TV", "b4")]
    lines = spark.createDataFrame([("f", 1, "v3,TV,b3", at(1)), ("f", 2, "v3,TV,b3,x", at(1)), ("f", 3, "v4,TV,b5", at(1))], LINES)
    create_parquet_table(spark.createDataFrame(records, RECORDS), "repair_test", f"{scratch}/records")
    got = bag(billing.repair_table(spark, "repair_test", lines))
    assert got == {
        ("d", "v1", "TV", "b1", "repaired"): 1, ("d", "v1", "TV", "b1", "kept"): 1, ("d", "v2", "TV", " ", "unknown"): 1, ("d", "v3", "TV", "b3", "repaired"): 2,
        ("d", "v4", "TV", None, "disputed"): 1, ("d", "v4", "TV", "b4", "kept"): 1}
    once = bag(spark.read.table("repair_test"))
    assert sum(once.values()) == 7
    billing.repair_table(spark, "repair_test", lines)
    assert bag(spark.read.table("repair_test")) == once


def test_retention_counts_from_a_given_day(spark):
    records = spark.createDataFrame([("01-01-2026", "v", "TV", "b"), ("01-02-2026", "v", "TV", "b"), ("soon", "v", "tv", "b"), ("01-01-2020", "VGT_Datashare_ID", "LOB", "BTN")], RECORDS)
    got = bag(billing.retention_report(records, F.lit(dt.date(2026, 1, 11)), retention_days=9))
    assert got == {("TV", 2, 1, 0, dt.date(2026, 1, 1)): 1, ("tv", 1, 0, 1, None): 1}
