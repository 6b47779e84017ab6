"""Collocations against a count of every phrase in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rowsmith.llm import phrases

DOCS = "rank string, lang string, text string, phrase string, n long"


def made_up_rows():
    pick = random.Random(7)
    words = ["The", "the", "ship", "of", "é", "new", "york", "a b", "x" * 300, "city", "harbour", "old"]
    fixed = ["new york city hall", "ship of the line", "old old old old old"]
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \t\n.,"), (None, "new york city hall\rnew  york\tcity"), ("", "of the of the of the of the")]
    for _ in range(150):
        text = "".join(pick.choice([*words, *fixed]) + pick.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(pick.randint(0, 30)))
        rows += [(pick.choice(["en", "en", "en", "und", None, "de"]), text)] * pick.choice([1, 1, 1, 3])
    return rows


def expected(rows, least, top, absorbed=80):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und" if lang is None else lang] += len(words)
            for k in range(1, 5):
                count["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= absorbed * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items()):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)}
    return out


@pytest.mark.parametrize(("shards", "bits"), [(1, 1 << 20), (2, 1 << 20), (3, 1 << 20), (3, 64)])
def test_collocations_match_a_full_count(spark, monkeypatch, shards, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([("x", lang, text, None, 1) for lang, text in rows], DOCS)
    search = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, least, n: search(docs, least, n, bits))
    got = phrases.mine_phrases(docs, least=6, top=20, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == expected(rows, 6, 20)


def test_no_phrase_is_frequent(spark):
    docs = spark.createDataFrame([("x", "en", "one two three", None, 1)], DOCS)
    assert phrases.mine_phrases(docs).count() == 0
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_large_counts_are_exact(spark):
    big = 9 * 10**15
    rows = [("en", "a", 1, big + 1), ("en", "b", 1, big + 2), ("en", "a b", 2, big)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long")
    assert phrases.score_phrases(counts, 30, 80).first()["score"] == 2000000 * big // (2 * big + 3)
