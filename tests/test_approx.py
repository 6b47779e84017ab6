"""Approximate reports stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import math

from compare import duckdb_over
from pyspark.sql import functions as F

from rowsmith.plans.datashare import run_approx_distinct_btn_by_lob
from rowsmith.plans.keyed import run_approx_score_quantiles
from rowsmith.plans.roster import HLL_LG_K, run_approx_age_quantiles_by_category, run_approx_distinct_phones_by_category

PARTS = """WITH parts AS (SELECT CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
FROM datashare_lines), data AS (SELECT f[2] AS lob, f[3] AS btn FROM parts WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID')"""


def within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates(spark, data_root):
    for table_set in ("sf0.01", "odd"):
        tables = f"{data_root}/{table_set}"
        con = duckdb_over(tables)
        exact = dict(con.execute("SELECT category, count(DISTINCT phone) FROM players GROUP BY 1").fetchall())
        got = {r.category: r.approx_phones for r in run_approx_distinct_phones_by_category(spark, tables).collect()}
        assert got.keys() == exact.keys()
        assert all(within(got[k], v) for k, v in exact.items())
        exact = dict(con.execute(PARTS + " SELECT lob, count(DISTINCT CASE WHEN btn <> '' THEN btn END) FROM data GROUP BY 1").fetchall())
        got = {r.lob: r.approx_btns for r in run_approx_distinct_btn_by_lob(spark, tables).collect()}
        assert got.keys() == exact.keys()
        assert all(within(got[k], v) for k, v in exact.items())


def rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return ranks and any(abs(r - target) <= slack for r in ranks)


def test_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duckdb_over(tables)
    scores = {}
    for key, value in con.execute("SELECT key, value FROM kv_scores").fetchall():
        scores.setdefault(key, []).append(value)
    for r in run_approx_score_quantiles(spark, tables).collect():
        vals = sorted(scores[r.key])
        assert r.n == len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert rank_ok(vals, v, q, max(1, 0.01 * len(vals)))
    ages = {}
    sql = "SELECT category, CAST(trim(age) AS INTEGER) FROM players WHERE regexp_full_match(trim(age), '[0-9]+') AND TRY_CAST(trim(age) AS HUGEINT) <= 120"
    for cat, a in con.execute(sql).fetchall():
        ages.setdefault(cat, []).append(a)
    for r in run_approx_age_quantiles_by_category(spark, tables).collect():
        vals = sorted(ages[r.category])
        assert r.valid == len(vals)
        assert rank_ok(vals, r.p50, 0.5, 0.01 * len(vals))
        assert rank_ok(vals, r.p90, 0.9, 0.01 * len(vals))


def test_hll_exact_below_one_hundred(spark):
    # Made-up phone numbers: group g holds g distinct values, each repeated twice.
    rows = [(g, f"+1-555-{g:03d}-{i:05d}") for g in range(1, 161, 3) for i in range(g) for _ in range(2)]
    df = spark.createDataFrame(rows, "g int, phone string")
    got = {r.g: r.e for r in df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("phone", HLL_LG_K)).alias("e")).collect()}
    for g, estimate in got.items():
        assert within(estimate, g), (g, estimate)
