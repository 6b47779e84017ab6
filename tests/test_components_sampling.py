"""Connected components against a brute-force union-find; stratified sampling bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from helpers import PLAYER

from rowsmith.operators import components
from rowsmith.operators.components import components_of_pairs, connected_components
from rowsmith.sources import ParquetTables
from rowsmith.plans.roster import phone_share_groups, stratified_player_sample


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        by_link.setdefault(link, []).append(node)
    for members in by_link.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(f"n{i:03d}", f"chain") for i in range(0, 10)]
    edges += [(f"n{i:03d}", f"l{i}") for i in range(10, 40)] + [(f"n{i + 1:03d}", f"l{i}") for i in range(10, 39)]
    edges += [("n050", "hub"), ("n051", "hub"), ("n052", "solo"), ("n045", "x"), ("n041", "x"), ("n059", "y"), ("n041", "y")]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "node string, link string"),
    ).collect()}
    assert got == brute_components(nodes, edges)


def test_households(spark):
    rows = [("Ann Lee", "1", "p1", "A"), ("ann  lee", "2", "p2", "A"), ("Bo", "3", "p2", "A"), ("bo", "4", "p3", "B"),
            (None, "5", "p4", "B"), ("  ", "6", "p5", "B"), ("Cy", "7", "p6", "B")]
    got = {r.phone: (r.group_id, r.group_size) for r in phone_share_groups(spark.createDataFrame(rows, PLAYER)).collect()}
    assert got == {"p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3), "p4": ("p4", 1), "p5": ("p5", 1), "p6": ("p6", 1)}


def test_stratified_sample_bounds(spark, data_root):
    players = ParquetTables(spark, f"{data_root}/sf0.01")("players")
    sizes = Counter(r.category for r in players.select("category").collect())
    full = Counter(tuple(r) for r in players.collect())
    f = 0.01
    sample = stratified_player_sample(players, f, seed=3).collect()
    got = Counter(r.category for r in sample)
    for cat, n in sizes.items():
        s = got[cat]
        assert s >= 1
        assert abs(s - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1
    assert not Counter(tuple(r) for r in sample) - full
    again = stratified_player_sample(players, f, seed=3).collect()
    other = stratified_player_sample(players, f, seed=4).collect()
    assert Counter(tuple(r) for r in again) == Counter(tuple(r) for r in sample)
    assert Counter(tuple(r) for r in other) != Counter(tuple(r) for r in sample)


def test_equal_rows_are_drawn_independently(spark, scratch):
    n, f = 20_000, 0.01
    spark.range(n).selectExpr("'Ann' name", "'30' age", "'1' phone", "'A' category").write.parquet(f"{scratch}/players")
    drawn = stratified_player_sample(spark.read.parquet(f"{scratch}/players"), f).count()
    assert abs(drawn - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1


def test_only_nodes_with_several_shared_links_are_contracted(spark, monkeypatch):
    contracted = []
    monkeypatch.setattr(components, "components_of_pairs", lambda pairs, f=components.components_of_pairs: (contracted.append(pairs.count()), f(pairs))[1])
    edges = [(f"n{i:03d}", f"l{i % 10}") for i in range(200)] + [("n000", "l1"), ("n002", "own"), ("n003", ""), ("n004", ""), ("n005", None), (None, "l5"), (None, "l6")]
    nodes = [(n,) for n, _ in edges] + [("alone",)]
    found = connected_components(spark.createDataFrame(nodes, "node string"), spark.createDataFrame(edges, "node string, link string")).collect()
    expected = {f"n{i:03d}": (f"n{0 if i % 10 == 1 else i % 10:03d}", 40 if i % 10 < 2 else 20) for i in range(200)}
    assert sorted(tuple(r) for r in found) == sorted((n, *x) for n, x in (expected | {"alone": ("alone", 1)}).items())
    assert contracted == [1]


@pytest.mark.parametrize("order", ["rising", "falling", "random"])
def test_long_chains_settle_in_few_rounds(spark, monkeypatch, order):
    n = 1000
    ids = list(range(n))
    if order == "falling":
        ids.reverse()
    elif order == "random":
        random.Random(3).shuffle(ids)
    rounds = []
    monkeypatch.setattr(components, "follow_best", lambda edges, k, f=components.follow_best: (rounds.append(k), f(edges, k))[1])
    pairs = spark.createDataFrame([(ids[i], ids[i + 1]) for i in range(n - 1)], "a long, b long")
    got = {r.node: r.component for r in components_of_pairs(pairs).collect()}
    assert got == dict.fromkeys(range(n), 0)
    assert len(rounds) <= 20


def test_pairs_with_nulls_loops_and_repeats(spark):
    pairs = [(3, 3), (None, 1), (5, 4), (4, 5), (5, 4), (9, None), (4, 7)]
    got = {r.node: r.component for r in components_of_pairs(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {3: 3, 4: 4, 5: 4, 7: 4}
    assert components_of_pairs(spark.createDataFrame([], "a long, b long")).count() == 0


def test_later_rounds_generate_no_new_code(spark):
    edges = spark.range(100).selectExpr("id as a", "id + 1 as b")
    compiled = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    components.follow_best(edges, 0).write.format("noop").mode("overwrite").save()
    before = compiled.getCount()
    for round_no in (1, 2):
        components.follow_best(edges, round_no).write.format("noop").mode("overwrite").save()
    assert compiled.getCount() == before
