"""Strict many-to-one lookup: exactly one team row per phone on either side, or failure."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import PLAYER, TEAM, bag, fails

from rowsmith.plans.roster import (
    city_player_counts,
    join_lookup_exactly_one,
    lookup_lines,
    lookup_quarantine,
    lookup_with_default,
)

PLAYERS = [("Asha", "30", "111", "A"), ("Ben", None, "222", "A"), ("Cleo", "25", "222", "B"), ("Dev", "28", "444", "D")]
TEAMS = [("111", "Pune", "Red"), ("222", "Leeds", "Blue"), ("444", "Perth", "Gold"), ("999", "Cork", "Green")]
LINES = ["111, Pune, Asha, 30", "222, Leeds, Ben, null", "222, Leeds, Cleo, 25", "444, Perth, Dev, 28"]


def frames(spark, players=PLAYERS, teams=TEAMS):
    return spark.createDataFrame(players, PLAYER), spark.createDataFrame(teams, TEAM)


def test_golden(spark):
    p, t = frames(spark)
    assert bag(lookup_lines(p, t), "line") == Counter(LINES)
    assert join_lookup_exactly_one(p, t).count() == len(PLAYERS)


@pytest.mark.parametrize(
    "teams",
    [
        [r for r in TEAMS if r[0] != "444"],  # a player's phone has no team row
        TEAMS + [TEAMS[0]],  # an identical repeat of a used phone
        TEAMS + [TEAMS[3]],  # a repeat of a phone no player has
        TEAMS + [("111", "Oslo", "Red")],  # a conflicting repeat
        TEAMS[:3] + [("999", None, "Green")],  # a null city, even unused
        TEAMS + [(None, "Nowhere", "None")],  # a null phone
    ],
)
def test_violations_fail_under_collect_and_count(spark, teams):
    p, t = frames(spark, teams=teams)
    out = join_lookup_exactly_one(p, t)
    fails(lambda: out.collect())
    fails(lambda: out.count())
    fails(lambda: lookup_lines(p, t).count())


def test_null_player_phone_fails(spark):
    p, t = frames(spark, players=PLAYERS + [("Zed", "40", None, "A")])
    fails(lambda: join_lookup_exactly_one(p, t).count())


def test_default_city_for_missing_team(spark):
    p, t = frames(spark, teams=[r for r in TEAMS if r[0] != "444"])
    rows = {r.phone: r.city for r in lookup_with_default(p, t).collect()}
    assert rows["444"] == "none"
    lines = bag(lookup_with_default(p, t), "line")
    assert lines["444, none, Dev, 28"] == 1


def test_default_still_fails_on_duplicates(spark):
    p, t = frames(spark, teams=TEAMS + [TEAMS[3]])
    fails(lambda: lookup_with_default(p, t).count())


def test_quarantine_statuses(spark):
    teams = [("111", "Pune", "Red"), ("222", "Leeds", "Blue"), ("222", "Leeds", "Blue"), ("444", None, "Gold")]
    p, t = frames(spark, players=PLAYERS + [("Eli", "9", "555", "A")], teams=teams)
    status = bag(lookup_quarantine(p, t).select("phone", "status"))
    assert status == Counter({
        ("111", "exported"): 1, ("222", "many_teams"): 2, ("444", "null_city"): 1, ("555", "no_team"): 1,
    })


def test_city_counts_only_single_team_phones(spark):
    teams = [("111", "Pune", "Red"), ("222", "Leeds", "Blue"), ("222", "Leeds", "Blue"), ("444", None, "Gold")]
    p, t = frames(spark, teams=teams)
    assert bag(city_player_counts(p, t)) == Counter({("Pune", 1, 1): 1, (None, 1, 1): 1})
