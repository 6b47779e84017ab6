"""Runs of repeated word sequences against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from rowsmith.llm import periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """(start, length, period) of every run, by comparing all words that are a period apart."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at : end + period]
            if len(run) >= max(6, 4 * period) and not any(run[d:] == run[:-d] for d in range(1, period)):
                found.append((at, len(run), period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    pick = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é " * 40, "x" * 5000, "one word " * 8, "tick tock\n" * 20000]
    for _ in range(300):
        words = []
        for _ in range(pick.randint(1, 5)):
            period = [pick.choice("abcde"[: pick.choice([2, 3, 5])]) for _ in range(pick.choice([1, 1, 2, 3, 4, 5, 7, 12, 19]))]
            if pick.random() < 0.3:
                period = period * 2 + period[: pick.randint(0, len(period))]
            words += (period * 9)[: pick.randint(1, 7 * len(period))]
        texts.append(pick.choice([" ", "\t", "\r\n"]).join(words))
    return texts


def test_runs_match_a_search_of_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, length long")
    got = {r.doc_id: r for r in periods.summarise_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [(0, 40000, 2)] if len(words) == 40000 else all_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        r = got[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best), text
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_collapsing_leaves_other_texts_and_columns_alone(spark):
    rows = [(1, "go  on", "x"), (1, "go on " * 5, None), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string")
    got = periods.collapse_runs(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "go  on", "x"), (1, "go on", None), (2, None, "x")}
    assert periods.summarise_runs(docs.limit(0)).count() == 0
