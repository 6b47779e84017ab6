"""Sports-roster jobs and reports over the rate card, the players and the phone directory.

Tables (all text columns, as typed by the sources):

* ``payment_categories(Category, Basepayment)`` - the rate card; small and of fixed size.
* ``players(name, age, phone, category)`` - the roster; the large table. A few categories and
  phones are hot (one category may hold a large share of all rows).
* ``player_teams(phone, city, team)`` - the phone directory; grows with the roster.

The rate card joins players by exact category (``Category`` = ``category``); the directory joins
players by exact phone. Every function takes DataFrames and returns a lazy DataFrame; the
``run_*`` functions read a folder of Parquet tables and are the entry points of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.values import (
    age_value,
    checked_key,
    lenient_amount,
    normalize_code,
    normalize_name,
    plain_integer_text,
)
from rowsmith.functions.text import format_delimited_line
from rowsmith.operators.components import connected_components
from rowsmith.operators.joins import (
    join_lines,
    join_types_of_row,
    keyed_join,
    left_only,
    lookup_exactly_one,
    lookup_status,
    team_rows_by_key,
)
from rowsmith.operators.projections import key_by, project_fields
from rowsmith.operators.sampling import stratified_sample
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.operators.udf import flat_map_rows
from rowsmith.sources import ParquetTables, scan_table

RATE_CARD_PAYLOAD = ("Basepayment",)
PLAYER_PAYLOAD = ("name", "age", "phone")


# ---------------------------------------------------------------- rate card x players joins


def rate_card_join(payment_categories: DataFrame, players: DataFrame, how: str) -> DataFrame:
    """Rate card (left) joined with players (right) by exact category: ``key, left, right``.

    m rate-card rows and n players of one category give m x n pairs. A null category on either
    side or a null Basepayment fails the job.
    """
    return keyed_join(
        payment_categories, players, "Category", "category", RATE_CARD_PAYLOAD, PLAYER_PAYLOAD, how,
        require_left=("Basepayment",),
    )


def category_join_lines(payment_categories: DataFrame, players: DataFrame, how: str) -> DataFrame:
    """Lines ``Category, Basepayment, name, age, phone`` of one join type.

    An unmatched rate-card row gives ``Category, Basepayment, `` (the player side is one empty
    field); an unmatched player gives ``category, , name, age, phone``.
    """
    joined = rate_card_join(payment_categories, players, how)
    return joined.select(join_lines(joined).alias("line"))


def four_join_lines(payment_categories: DataFrame, players_joined: DataFrame) -> DataFrame:
    """``(join_type, line)`` for all four join types, from the ``right`` join of ``rate_card_join``.

    Rate-card rows without players complete it to a full join. Each of its rows is tagged with
    every join type whose output holds it: matched pairs go to all four, unmatched rate-card rows to
    left and full, unmatched players to right and full.
    """
    key = checked_key("Category", "Basepayment", message="null Category or Basepayment in rate card")
    card = payment_categories.select(key.alias("key"), F.struct(*RATE_CARD_PAYLOAD).alias("left"))
    joined = players_joined.unionByName(left_only(card, players_joined))
    return joined.select(F.explode(join_types_of_row()).alias("join_type"), join_lines(joined).alias("line"))


def four_join_counts(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Line counts of the four join types, computed from per-category counts.

    Only the number of players per category is needed (a partial aggregate over the roster), so
    no m x n pair is ever built: inner = sum(m * n) over shared keys, and the outer joins add the
    unmatched rows of their preserved side.
    """
    n = players.groupBy(checked_key("category", message="null category in players").alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    m = payment_categories.groupBy(
        checked_key("Category", "Basepayment", message="null Category or Basepayment in rate card").alias("key")
    ).agg(F.count(F.lit(1)).alias("m"))
    per_key = m.join(n, "key", "full")
    totals = per_key.agg(
        F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0)).alias("inner"),
        F.coalesce(F.sum(F.when(F.col("n").isNull(), F.col("m"))), F.lit(0)).alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0)).alias("right_only"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("inner").alias("join_type"), F.col("inner").alias("lines")),
                F.struct(F.lit("left").alias("join_type"), (F.col("inner") + F.col("left_only")).alias("lines")),
                F.struct(F.lit("right").alias("join_type"), (F.col("inner") + F.col("right_only")).alias("lines")),
                F.struct(
                    F.lit("full").alias("join_type"),
                    (F.col("inner") + F.col("left_only") + F.col("right_only")).alias("lines"),
                ),
            )
        ).alias("r")
    ).select(F.col("r.join_type").alias("join_type"), F.col("r.lines").cast("bigint").alias("lines"))


# ---------------------------------------------------------------- rate card reports


def _category_counts(players: DataFrame) -> DataFrame:
    return players.groupBy("category").agg(F.count(F.lit(1)).alias("players"))


def category_player_counts(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Players and rate-card rows for every exact category text seen in either table."""
    pc = payment_categories.groupBy(F.col("Category").alias("category")).agg(F.count(F.lit(1)).alias("payment_rows"))
    joined = _category_counts(players).join(pc, "category", "full")
    return joined.select(
        "category",
        F.coalesce("players", F.lit(0)).alias("players"),
        F.coalesce("payment_rows", F.lit(0)).alias("payment_rows"),
    )


def players_without_category_row(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Player rows, unchanged and with repeats, whose category matches no rate-card row exactly."""
    cats = broadcast_if_small(payment_categories.select(F.col("Category").alias("_c")).distinct())
    return players.join(cats, players["category"] == cats["_c"], "left_anti").select(*players.columns)


def categories_without_players(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Rate-card categories no player uses, with their number of rate-card rows."""
    used = players.select(F.col("category").alias("Category")).distinct()
    pc = payment_categories.groupBy("Category").agg(F.count(F.lit(1)).alias("payment_rows"))
    return pc.join(used, "Category", "left_anti")


def category_payment_conflicts(payment_categories: DataFrame) -> DataFrame:
    """Rate-card categories with two or more rows; ``conflicting`` when their payments differ."""
    g = payment_categories.groupBy("Category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("Basepayment")).alias("payments"),
    )
    return g.where(F.col("rows") >= 2).select("Category", "rows", "payments", (F.size("payments") >= 2).alias("conflicting"))


def category_key_variants(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Player category codes that miss the rate card exactly but match it once normalized
    (upper case, no white space, '-' as '_'), with the rate-card codes they match."""
    counts = _category_counts(players)
    exact = broadcast_if_small(payment_categories.select(F.col("Category").alias("category")).distinct())
    missing = counts.join(exact, "category", "left_anti")
    card = broadcast_if_small(
        payment_categories.select(normalize_code("Category").alias("norm"), F.col("Category").alias("match")).distinct()
    )
    matched = missing.withColumn("norm", normalize_code("category")).join(card, "norm", "inner")
    return matched.groupBy("category", "players").agg(F.sort_array(F.collect_set("match")).alias("matches")).select(
        "category", "matches", "players"
    )


def category_variant_recovery(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Per normalized rate-card code: players the exact join matches, players it loses only to a
    case, blank or punctuation variant of the code, and those variant codes.

    Sizes the data-quality gap of the strict category join. Players are counted per raw code
    first (a partial aggregate), so only one row per distinct code meets the rate card.
    """
    counts = _category_counts(players)
    card = payment_categories.select(normalize_code("Category").alias("norm"), F.col("Category").alias("code")).distinct()
    exact_codes = card.select(F.col("code").alias("category"), F.lit(True).alias("exact"))
    per_code = counts.join(broadcast_if_small(exact_codes), "category", "left").withColumn("norm", normalize_code("category"))
    known = broadcast_if_small(card.select("norm").distinct())
    matched = per_code.join(known, "norm", "inner")
    return matched.groupBy("norm").agg(
        F.coalesce(F.sum(F.when(F.col("exact"), F.col("players"))), F.lit(0)).alias("exact_players"),
        F.coalesce(F.sum(F.when(F.col("exact").isNull(), F.col("players"))), F.lit(0)).alias("variant_players"),
        F.sort_array(F.collect_list(F.when(F.col("exact").isNull(), F.col("category")))).alias("variant_codes"),
    ).withColumnRenamed("norm", "code")


def basepayment_parse_report(payment_categories: DataFrame) -> DataFrame:
    """Each rate-card row with ``plain`` (digits only) and its lenient ``amount`` (decimal(14,2))."""
    return payment_categories.select(
        "Category",
        "Basepayment",
        plain_integer_text("Basepayment").alias("plain"),
        lenient_amount("Basepayment", 14).alias("amount"),
    )


def payroll_by_category(payment_categories: DataFrame, players: DataFrame) -> DataFrame:
    """Base payment owed per rate-card category over its m x n (rate-card row, player) pairs.

    Needs only players per category (a partial aggregate), so the pairs are counted, not built:
    each rate-card row contributes ``n`` pairs and ``n * amount``.
    """
    n = _category_counts(players).withColumnRenamed("category", "Category")
    pc = payment_categories.select("Category", lenient_amount("Basepayment", 14).alias("amount"))
    pairs = pc.join(n, "Category", "inner")
    return pairs.groupBy("Category").agg(
        F.sum("players").alias("pairs"),
        F.coalesce(F.sum(F.col("amount") * F.col("players")), F.lit(0)).cast("decimal(22,2)").alias("payroll"),
        F.coalesce(F.sum(F.when(F.col("amount").isNull(), F.col("players"))), F.lit(0)).alias("unpriced"),
    )


# ---------------------------------------------------------------- player profiles


def age_profile_by_category(players: DataFrame) -> DataFrame:
    """Valid, invalid and null ages per category with min, max and mean of the valid ones."""
    age = age_value("age")
    return players.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(age).alias("valid"),
        F.count(F.when(F.col("age").isNull(), F.lit(1))).alias("nulls"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.avg(age).alias("mean_age"),
    ).select(
        "category", "rows", "valid", "nulls", (F.col("rows") - F.col("valid") - F.col("nulls")).alias("invalid"),
        "min_age", "max_age", "mean_age",
    )


def approx_age_quantiles_by_category(players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid ages per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error at most
    n / accuracy), so a hot category costs no more memory than a cold one.
    """
    valid = players.select("category", age_value("age").alias("a")).where(F.col("a").isNotNull())
    q = valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("valid"),
        F.percentile_approx("a", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("category", "valid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# HLL sketch size (log2 of buckets): about 0.8 % standard error; small sets are counted exactly.
HLL_LG_K = 14


def approx_distinct_phones_by_category(players: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct phones per category from a mergeable HyperLogLog sketch.

    Sketches are built per partition and merged, so no phone set is ever held per group; small
    groups stay exact because the sketch keeps exact coupons until it fills. Sketches skip empty
    text, so every phone gets a character in front.
    """
    return players.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "phone"), lg_k)).alias("approx_phones")
    )


def stratified_player_sample(players: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of each category's players, and at least one per category."""
    return stratified_sample(players, "category", fraction, seed)


def duplicate_player_rows(players: DataFrame) -> DataFrame:
    """Roster rows occurring two or more times with all four fields equal (null equals null)."""
    g = players.groupBy("name", "age", "phone", "category").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def shared_phone_players(players: DataFrame) -> DataFrame:
    """Phones with two or more distinct player records (exact repeats counted once)."""
    distinct_rows = players.select("name", "age", "phone", "category").distinct()
    g = distinct_rows.groupBy("phone").agg(
        F.count(F.lit(1)).alias("player_rows"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("category").alias("categories"),
    )
    return g.where(F.col("player_rows") >= 2)


def name_normalized_duplicates(players: DataFrame) -> DataFrame:
    """(phone, normalized name) groups holding two or more distinct raw names.

    Names are case-folded, trimmed and have inner white space collapsed; null names are ignored.
    Raw names are first reduced per (phone, name), so each group keeps only distinct names.
    """
    per_name = (
        players.where(F.col("name").isNotNull())
        .groupBy("phone", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized_name", normalize_name("name"))
    )
    g = per_name.groupBy("phone", "normalized_name").agg(
        F.sort_array(F.collect_list("name")).alias("variants"),
        F.sum("n").alias("rows"),
    )
    return g.where(F.size("variants") >= 2)


def phone_share_groups(players: DataFrame) -> DataFrame:
    """Households: phones connected, transitively, by a shared normalized player name.

    Connected components of the phone-name graph, by randomised contraction on Spark
    (see ``connected_components``). ``group_id`` is the smallest phone of the component. Null and
    empty names connect nothing.
    """
    phones = players.select(F.col("phone").alias("node"))
    edges = players.select(F.col("phone").alias("node"), normalize_name("name").alias("link"))
    return connected_components(phones, edges).select(
        F.col("node").alias("phone"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


# Output of ``player_name_tokens``: one row per white-space separated token of a player's name.
NAME_TOKEN_SCHEMA = "phone string, category string, position int, token string"


def name_tokens(row: dict):
    """Per-row helper: the tokens of a player's name with their positions; none for a null name."""
    name = row["name"]
    if name is None:
        return
    for position, token in enumerate(name.split()):
        yield (row["phone"], row["category"], position, token)


def player_name_tokens(players: DataFrame) -> DataFrame:
    """``name_tokens`` applied to every player through the row-function hook ``flat_map_rows``:
    zero rows for a null or blank name, one per token otherwise."""
    return flat_map_rows(players.select("name", "phone", "category"), name_tokens, NAME_TOKEN_SCHEMA)


# ---------------------------------------------------------------- phone directory lookups


def join_lookup_exactly_one(players: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Each player with the city of the single team row of its phone; any ambiguity fails.

    Fails if a phone (with or without players) has two or more team rows, a team row has a null
    city or phone, or a player's phone has no team row or is null. One row per player row.
    """
    out = lookup_exactly_one(players, player_teams, "phone", "phone", "city")
    return out.select("phone", "city", "name", "age")


def lookup_with_default(players: DataFrame, player_teams: DataFrame, default_city: str = "none") -> DataFrame:
    """As the strict lookup, but a phone without a team row gets ``default_city``."""
    out = lookup_exactly_one(players, player_teams, "phone", "phone", "city", missing="default", missing_value=default_city)
    return out.select(
        "phone", "city", "name", "age", F.array_join(F.array("phone", "city", "name", "age"), ", ", "null").alias("line")
    )


def lookup_lines(players: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Strict lookup formatted as ``phone, city, name, age`` lines."""
    out = join_lookup_exactly_one(players, player_teams)
    return out.select(F.array_join(F.array("phone", "city", "name", "age"), ", ", "null").alias("line"))


def lookup_quarantine(players: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Every player with ``status`` and, when exported, its ``line``; never fails."""
    out = lookup_status(players, player_teams, "phone", "phone", "city")
    line = F.when(
        F.col("status") == "exported", F.array_join(F.array("phone", "city", "name", "age"), ", ", "null")
    )
    return out.select("phone", "status", line.alias("line"), "name", "age", "category", "city")


def phones_without_team(players: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Distinct player phones with no team row, and how many player rows use each."""
    per_phone = players.groupBy("phone").agg(F.count(F.lit(1)).alias("players"))
    team_phones = player_teams.select(F.col("phone").alias("_p")).distinct()
    return per_phone.join(team_phones, per_phone["phone"] == team_phones["_p"], "left_anti")


def team_phone_duplicates(player_teams: DataFrame) -> DataFrame:
    """Phones with two or more team rows; ``identical`` when all rows are equal (null = null).

    Identity is checked with min and max of the row (a partial aggregate), not by collecting rows.
    """
    row = F.struct("city", "team")
    g = player_teams.groupBy("phone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return g.where(F.col("rows") >= 2).select("phone", "rows", "cities", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def orphan_team_rows(player_teams: DataFrame, players: DataFrame) -> DataFrame:
    """Team rows, unchanged and with repeats, whose phone no player uses."""
    used = players.select(F.col("phone").alias("_p")).distinct()
    return player_teams.join(used, player_teams["phone"] == used["_p"], "left_anti").select("phone", "city", "team")


def _single_team_phones(player_teams: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    per = team_rows_by_key(player_teams, "phone", "city", extra)
    return per.where(F.col("n") == 1).select(F.col("key").alias("phone"), "city", *extra)


def city_player_counts(players: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Players and distinct phones per city, via phones with exactly one team row.

    Players are first counted per phone, so the join pairs one row per phone on each side and a
    phone shared by many players is no hotter than any other.
    """
    per_phone = players.groupBy("phone").agg(F.count(F.lit(1)).alias("n"))
    joined = per_phone.join(_single_team_phones(player_teams), "phone", "inner")
    return joined.groupBy("city").agg(F.sum("n").alias("players"), F.count(F.lit(1)).alias("phones"))


def team_player_counts(players: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Players and distinct categories per team, via phones with exactly one team row."""
    per_phone = players.groupBy("phone", "category").agg(F.count(F.lit(1)).alias("n"))
    joined = per_phone.join(_single_team_phones(player_teams, ("team",)).drop("city"), "phone", "inner")
    return joined.groupBy("team").agg(F.sum("n").alias("players"), F.count_distinct("category").alias("categories"))


# ---------------------------------------------------------------- runners over a Parquet folder


def _t(spark: SparkSession, tables_dir: str) -> ParquetTables:
    return ParquetTables(spark, tables_dir)


def run_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_join_lines(t("payment_categories"), t("players"), "inner")


def run_join_left_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_join_lines(t("payment_categories"), t("players"), "left")


def run_join_right_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_join_lines(t("payment_categories"), t("players"), "right")


def run_join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_join_lines(t("payment_categories"), t("players"), "full")


def run_four_join_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return four_join_counts(t("payment_categories"), t("players"))


def run_join_lookup_exactly_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return join_lookup_exactly_one(t("players"), t("player_teams"))


def run_lookup_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookup_with_default(t("players"), t("player_teams"))


def run_category_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_player_counts(t("payment_categories"), t("players"))


def run_players_without_category_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return players_without_category_row(t("payment_categories"), t("players"))


def run_categories_without_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return categories_without_players(t("payment_categories"), t("players"))


def run_category_payment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_payment_conflicts(_t(spark, tables_dir)("payment_categories"))


def run_category_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_key_variants(t("payment_categories"), t("players"))


def run_category_variant_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return category_variant_recovery(t("payment_categories"), t("players"))


def run_basepayment_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basepayment_parse_report(_t(spark, tables_dir)("payment_categories"))


def run_payroll_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return payroll_by_category(t("payment_categories"), t("players"))


def run_age_profile_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_profile_by_category(_t(spark, tables_dir)("players"))


def run_approx_age_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_age_quantiles_by_category(_t(spark, tables_dir)("players"))


def run_approx_distinct_phones_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_phones_by_category(_t(spark, tables_dir)("players"))


def run_stratified_player_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_player_sample(_t(spark, tables_dir)("players"))


def run_duplicate_player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_player_rows(_t(spark, tables_dir)("players"))


def run_shared_phone_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_phone_players(_t(spark, tables_dir)("players"))


def run_name_normalized_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_normalized_duplicates(_t(spark, tables_dir)("players"))


def run_phone_share_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phone_share_groups(_t(spark, tables_dir)("players"))


def run_flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_name_tokens(_t(spark, tables_dir)("players"))


def run_phones_without_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return phones_without_team(t("players"), t("player_teams"))


def run_team_phone_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_phone_duplicates(_t(spark, tables_dir)("player_teams"))


def run_orphan_team_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return orphan_team_rows(t("player_teams"), t("players"))


def run_city_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return city_player_counts(t("players"), t("player_teams"))


def run_team_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return team_player_counts(t("players"), t("player_teams"))



def run_scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the roster."""
    return scan_table(spark, f"{tables_dir}/players.parquet")


def run_project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster's name, age and phone as strings."""
    return project_fields(_t(spark, tables_dir)("players"), ["name", "age", "phone"])


def run_key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players keyed by category with ``name, age, phone`` as one payload string."""
    return key_by(_t(spark, tables_dir)("players"), "category", PLAYER_PAYLOAD)


def run_format_delimited_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster row as one ``name, age, phone, category`` line (null printed ``null``)."""
    return _t(spark, tables_dir)("players").select(format_delimited_line("name", "age", "phone", "category").alias("line"))
