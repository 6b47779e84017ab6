"""Rate card x players joins: bag semantics, whole-side fills, null failures, plan shape."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from helpers import PLAYER, RATE_CARD, bag, fails, plan
from rowsmith.operators.sizing import fits_rows
from rowsmith.plans.roster import category_join_lines, four_join_counts, four_join_lines, rate_card_join, run_four_join_counts

MATCHED = ["A, 700, Asha, 30, 111", "A, 700, Ben, null, 222", "B, 500, Cleo, 25, 222", "B, 550, Cleo, 25, 222"]
LEFT_ONLY = ["C, 300, "]
RIGHT_ONLY = ["D, , Dev, 28, 444"]
EXPECTED = {
    "inner": MATCHED,
    "left": MATCHED + LEFT_ONLY,
    "right": MATCHED + RIGHT_ONLY,
    "full": MATCHED + LEFT_ONLY + RIGHT_ONLY,
}


@pytest.fixture()
def roster(spark):
    players = spark.createDataFrame(
        [("Asha", "30", "111", "A"), ("Ben", None, "222", "A"), ("Cleo", "25", "222", "B"), ("Dev", "28", "444", "D")], PLAYER
    )
    card = spark.createDataFrame([("A", "700"), ("B", "500"), ("B", "550"), ("C", "300")], RATE_CARD)
    return card, players


def test_keys_compare_exactly(spark):
    players = spark.createDataFrame([("Eve", "20", "1", "gold "), ("Fay", "21", "2", "GOLD"), ("Gus", "22", "3", "gold")], PLAYER)
    card = spark.createDataFrame([("gold", "10")], RATE_CARD)
    assert bag(category_join_lines(card, players, "inner"), "line") == Counter(["gold, 10, Gus, 22, 3"])


def test_repeats_multiply(spark):
    players = spark.createDataFrame([("Eve", "20", "1", "K")] * 3, PLAYER)
    card = spark.createDataFrame([("K", "1"), ("K", "1")], RATE_CARD)
    assert category_join_lines(card, players, "inner").count() == 6


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_null_player_category_fails(spark, how):
    players = spark.createDataFrame([("Eve", "20", "1", None), ("Fay", "21", "2", "K")], PLAYER)
    card = spark.createDataFrame([("K", "1")], RATE_CARD)
    lines = category_join_lines(card, players, how)
    fails(lambda: lines.collect(), "null category")
    fails(lambda: lines.count(), "null category")


@pytest.mark.parametrize("row", [(None, "1"), ("K", None)])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_null_rate_card_key_or_payment_fails(spark, row, how):
    players = spark.createDataFrame([("Fay", "21", "2", "Z")], PLAYER)
    card = spark.createDataFrame([row, ("Z", "5")], RATE_CARD)
    lines = category_join_lines(card, players, how)
    fails(lambda: lines.collect(), "left input")
    fails(lambda: lines.count(), "left input")


def test_four_join_lines_and_counts(roster):
    card, players = roster
    rows = four_join_lines(card, rate_card_join(card, players, "right")).collect()
    got = {jt: Counter(r.line for r in rows if r.join_type == jt) for jt in EXPECTED}
    assert got == {jt: Counter(v) for jt, v in EXPECTED.items()}
    counts = {r.join_type: r.lines for r in four_join_counts(card, players).collect()}
    assert counts == {jt: len(v) for jt, v in EXPECTED.items()}
    assert counts["full"] == counts["left"] + counts["right"] - counts["inner"]


def test_counts_law_on_tables(spark, data_root):
    c = {r.join_type: r.lines for r in run_four_join_counts(spark, f"{data_root}/sf0.001").collect()}
    assert c["full"] == c["left"] + c["right"] - c["inner"]


def test_small_rate_card_is_broadcast_and_players_not_shuffled(roster):
    card, players = roster
    text = plan(category_join_lines(card, players, "right"))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_size_check_bounds_rows_and_bytes(spark):
    df = spark.createDataFrame([("k", "x" * 1000)] * 10, "a string, b string")
    assert fits_rows(df, max_rows=10)
    assert not fits_rows(df, max_rows=9)
    assert not fits_rows(df, max_rows=100, max_bytes=5_000)
    assert fits_rows(df.limit(0), max_rows=0)
