"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowsmith.llm import language, licences, mixing, neighbours, packing, quality, repeats, url_filter, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, row string, found string"


def made_up_docs(spark, texts):
    """Texts as documents, with a null source, odd texts and columns whose names could clash."""
    odd = [None, "", " \n\t", "a", "ab " * 3000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", None) for i, t in enumerate([*texts, *odd])]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def near_copies(spark):
    pick = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    bases = [[pick.choice(words) for _ in range(pick.choice([3, 6, 12, 20, 60, 150]))] for _ in range(25)]
    texts = []
    for _ in range(250):
        text = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2, 3])):
            text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(" ".join(text))
    return made_up_docs(spark, texts)


def expected_groups(rows):
    sets = {}
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_one_row_stays_of_similar_documents(spark):
    one, other, third = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (1, one), (2, one), (3, other), (None, third), (None, "short")]
    docs = spark.createDataFrame([(text, i, "s") for i, text in rows], "text string, doc_id long, source string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (3, other), (None, third), (None, "short")])


def expected_cuts(rows, match):
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - match + 1):
            if text[i : i + match] in seen:
                gone[i : i + match] = b"\1" * match
            seen.add(text[i : i + match])
        out[r.doc_id] = (bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\1+", bytes(gone))))
    return out


@pytest.mark.parametrize("frequent", [repeats.FREQUENT_ANCHORS, [(3, 38), (6, 1)]])
def test_repeated_passages_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT_ANCHORS", frequent)
    pick = random.Random(2)
    passages = ["".join(pick.choice("abcé ") for _ in range(pick.randint(60, 400))) for _ in range(10)]
    docs = made_up_docs(spark, ["".join(pick.choice([*passages, "a" * 150, "xy" * 90, str(pick.random())]) for _ in range(pick.randint(0, 5))) for _ in range(120)])
    cut = repeats.remove_repeats(docs)
    assert cut.columns == [*docs.columns, "kept", "n_spans"]
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in cut.collect()} == expected_cuts(docs.collect(), 100)


def test_packing_holds_every_token_once(near_copies):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(near_copies, os.path.join(folder, packing.VOCABULARY), 64).collect()
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in near_copies.collect()}
    covered = Counter()
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        covered[p.doc_id] += p.length
    assert covered == {i: len(x) for i, x in ids.items()}
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]


def test_mixture_keeps_its_limits(near_copies):
    assert mixing.mix_documents(near_copies, max_repetition=1.0).count() == near_copies.count()
    uses = Counter(r.doc_id for r in mixing.mix_documents(near_copies, max_repetition=2.0).collect())
    assert set(uses) == {r.doc_id for r in near_copies.collect()}
    assert max(uses.values()) <= 2
    sizes = mixing.measure(near_copies)
    budget = 5000
    used = mixing.realise(sizes, mixing.plan_sources(sizes, budget_tokens=budget)).agg(F.sum("n_tokens")).first()[0]
    assert budget <= used <= budget + 4 * 6000  # each source ends with the document that spends its budget


def test_languages_of_held_out_sentences(spark):
    rows = [("The ship was late and the crew had to wait for it in the harbour", None, "a.com", "en"), ("Der Hund und die Katze sind nicht im Haus", "en", "b.de", "de"),
            ("Les enfants sont dans la rue avec leur chien", None, "c.fr", "fr"), ("El perro y la casa de los niños es para todo", None, None, "es"),
            (None, "en", "a.com", None), ("", "en", "a.com", None), ("zq " * 40, "en", "a.com", None)]
    docs = spark.createDataFrame(rows, "text string, tag string, host string, wanted string")
    for r in language.identify_language(docs, declared="tag", host="host").collect():
        assert r.language == r.wanted
    assert language.identify_language(docs.limit(0)).count() == 0


def test_pages_show_their_text_and_declared_language(spark):
    html = """<!DOCTYPE html><HTML class=x lang='de-AT'><head><style>p{color:red}</style><script>var t="the";</script></head><!-- a note --><p>Caf&eacute; &amp; <b>Haus</b> 1 < 2</p>"""
    rows = [(html,), ("plain",), ("<html><html lang=fr>",), ("<p lang=en>a",), (None,), ("",), ("<" * 100_000 + "<!--" * 100_000,)]
    got = spark.createDataFrame(rows, "html string").select(language.visible_text(F.col("html")), language.markup_language(F.col("html"))).collect()
    assert (got[0][0].split(), got[0][1]) == (["Caf", "Haus", "1", "2"], "de-AT")
    assert [tuple(r) for r in got[1:3]] == [("plain", None), ("  ", None)]
    assert got[3][1] is None and tuple(got[4]) == (None, None) and got[5][0] == ""


def test_address_and_host_decide_where_the_text_does_not(spark):
    # "in" is a word of several languages; only what stands around the text tells them apart.
    german, dutch = "<p>Der Hund und die Katze sind nicht im Haus", "<p>De hond en de kat zijn niet in het huis"
    rows = [(1, "http://a.example.de/", "<p>in"), (2, "http://a.example.nl:80/", "<p>in"), *((i, f"https://www.blog.com/{i}", german) for i in range(10, 60)), *((i, f"https://www.krant.com/{i}", dutch) for i in range(60, 110)),
            (3, "https://www.blog.com/x", "<p>in"), (4, "https://www.krant.com/x", "<p>in"), (5, "https://new.krant.com/x", "<p>in"), (6, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    documents = spark.createDataFrame([(7, "The ship was late and the crew had to wait", None, None)], "doc_id long, text string, lang string, source string")
    got = {(r.doc_id, r.page_id): r.language for r in language.identify_everywhere(documents, pages).collect()}
    assert len(got) == len(rows) + 1 and got[7, None] == "en" and got[None, 6] is None
    assert [got[None, i] for i in range(1, 6)] == ["de", "nl", "de", "nl", "nl"]


def test_quality_counts_match_plain_python(near_copies):
    for r in quality.judge_quality(near_copies).collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "some text", "a", "b", "c", "d")], "doc_id long, text string, found string, spaces string, shares string, groups string")
    got = quality.judge_quality(docs)
    assert got.columns[:6] == docs.columns
    assert tuple(got.first())[2:6] == ("a", "b", "c", "d")


def test_neighbours_match_brute_force(spark):
    numbers = np.random.default_rng(3).normal(size=(300, 8))
    numbers[50:150] = numbers[0]
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    whole = np.floor(256 * numbers).astype(int)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()}
    want = {}
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(best)}
    assert got == want


def test_queries_skip_cells_out_of_reach():
    pick = np.random.default_rng(5)
    centres = np.floor(256 * pick.normal(size=(20, 16)))
    members = np.floor(centres[:, None] + 8 * pick.normal(size=(20, 50, 16)))
    radius = np.linalg.norm(members - centres[:, None], axis=2).max(axis=1)
    queries = members[:, 0]
    scores = np.einsum("qd,cmd->qcm", queries, members)
    least = np.sort(scores[np.arange(20), np.arange(20), 1:], axis=1)[:, -5]
    sent = neighbours.cells_in_reach(queries, least, centres, radius)
    assert not (~sent & (scores.max(axis=2) >= least[:, None])).any()
    assert sent.mean() < 0.25
    radius[3] = -np.inf
    assert not neighbours.cells_in_reach(queries, np.full(20, -np.inf), centres, radius)[:, 3].any()


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    rows = [(1, "http://a.com/", "é\r\n\r\n" * 900), (2, None, "é\r\n\r\n" * 900), (3, "http://b.com/x\ny", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "z" * 2500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = warc.read_chunks(warc.write_archives(warc.with_references(pages), f"{scratch}/archives")).collect()
    data = {}
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        data[int(c.record_id)] = data.get(int(c.record_id), b"") + bytes(c.data)
    assert data == {i: b"" if i == 1 else (html or "").encode() for i, _, html in rows}
    last = {int(c.record_id): c for c in chunks if c.last}
    assert {i: c.refers_to for i, c in last.items()} == {1: "2", 2: None, 3: None, 4: None, 5: None, 6: None}
    assert all(last[i].declared_digest == hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows)


def test_url_rules_and_held_out_addresses(spark):
    rows = [(1, "http://A.Example.org/es/1"), (2, "https://example.org/en/12?x"), (3, "http://x.org/a#b"), (4, None), (5, "no address"), (6, "http://news.valley-times.info/weather"), (7, "http://free-casino-bets.info/slots")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (1, 2, 3)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("x.org", "/a", "org/", "allow")]
    assert (got[4].host, got[4].path, got[5].host, got[5].rule) == ("", "", "", None)
    assert (got[6].verdict, got[7].verdict) == ("allow", "block")


def test_licence_notices(spark):
    rows = [(1, "Some text\nThis file is released under the MIT License."), (2, "She renewed her driving license and went home."), (3, None),
            (4, "Copyright 2020 Jo. Licensed under the Apache License, Version 2.0.\nAll rights reserved."), (4, "")]
    got = {r.doc_id: (r.licences, r.n_notices) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["mit"], 1), 2: (["unknown"], 0), 3: (["unknown"], 0), 4: (["apache-2.0", "proprietary"], 2)}


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in licences.scan_licences(docs).orderBy("doc_id").collect()]


def test_wrapped_licence_notices(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful."""
    bsd = """Redistribution and use in source and binary
forms, with or without modification, are
permitted provided that the following conditions
are met:"""
    chromium = "Use of this source code is\r\ngoverned by a BSD-style license\r\nthat can be found in the LICENSE file."
    assert licences_of(spark, [gpl.format(2), gpl.format(3), bsd, chromium]) == [["gpl-2.0"], ["gpl-3.0"], ["bsd-3-clause"], ["bsd-3-clause"]]


def test_neighbouring_lines_name_licences_of_their_own(spark):
    texts = ["Code under the MIT License\nText licensed under CC BY-SA 4.0", "Code under the MIT License\nCode under the MIT License"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, *r.licences, r.n_notices) for r in licences.scan_licences(docs).collect()} == {(0, "cc-by-sa", "mit", 2), (1, "mit", 1)}


def test_licence_notices_in_other_words_and_languages(spark):
    notices = {
        "Published under CC BY 4.0": "cc-by", "Distributed under CC BY-NC 4.0": "cc-by-nc", "Alle Rechte vorbehalten": "proprietary", "© 2020 Tous droits réservés.": "proprietary",
        "Todos los derechos reservados": "proprietary", "Veröffentlicht unter der MIT-Lizenz.": "mit", "Publié sous la licence Apache 2.0": "apache-2.0",
        "Er ging mit der Lizenz unter dem Arm nach Hause": "unknown", "Tous les droits de la ville": "unknown",
    }
    assert licences_of(spark, notices) == [[x] for x in notices.values()]
