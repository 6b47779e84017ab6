"""Properties over generated inputs: split rule, join-count law, independence from partitioning."""

from __future__ import annotations

from collections import Counter

from helpers import PLAYER, RATE_CARD, bag
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowsmith.functions import split_fields
from rowsmith.plans.keyed import cogroup_lines
from rowsmith.plans.roster import category_join_lines, four_join_counts

FIELD_CHARS = st.sampled_from(["a", "b", ",", " ", '"', "é", "\t", "5", "-"])
LINES = st.lists(st.text(FIELD_CHARS, max_size=12), min_size=1, max_size=40)
CODES = st.sampled_from(["A", "B", "C", "a", "A ", "D"])
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_split(line: str) -> list[str]:
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


@SLOW
@given(lines=LINES)
def test_split_rule_on_generated_lines(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields("value").alias("f")).collect()}
    assert all(got[i] == jvm_split(s) for i, s in enumerate(lines))


PLAYERS = st.lists(st.tuples(st.sampled_from(["Ann", "Bo", None]), st.sampled_from(["1", None]), st.sampled_from(["p1", "p2"]), CODES), max_size=25)
CARD = st.lists(st.tuples(CODES, st.sampled_from(["100", "1,000", " 5"])), max_size=8)


@SLOW
@given(players=PLAYERS, card=CARD)
def test_join_law_and_counts_agree_with_lines(spark, players, card):
    p = spark.createDataFrame(players, PLAYER)
    c = spark.createDataFrame(card, RATE_CARD)
    sizes = {how: category_join_lines(c, p, how).count() for how in ("inner", "left", "right", "full")}
    assert sizes["full"] == sizes["left"] + sizes["right"] - sizes["inner"]
    assert {r.join_type: r.lines for r in four_join_counts(c, p).collect()} == sizes


@SLOW
@given(names=st.lists(st.tuples(st.sampled_from(["k1", "k2", "hot"]), st.sampled_from(["x", "Y", "y"])), max_size=30),
       scores=st.lists(st.tuples(st.sampled_from(["k2", "k3", "hot"]), st.integers(-5, 20)), max_size=30),
       parts=st.integers(1, 5))
def test_cogroup_independent_of_partitioning(spark, names, scores, parts):
    n = spark.createDataFrame(names, "key string, value string")
    s = spark.createDataFrame(scores, "key string, value int")
    once = bag(cogroup_lines(n, s), "line")
    again = bag(cogroup_lines(n.repartition(parts), s.repartition(parts + 1)), "line")
    assert once == again
    assert sum(line.count(",") - 1 for line in once.elements()) == len(names) + len(scores)
    assert Counter(line.split(",")[0] for line in once.elements()) == Counter({k: 1 for k in {k for k, _ in names} | {k for k, _ in scores}})
