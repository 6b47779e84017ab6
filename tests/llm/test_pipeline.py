"""Every stage of the corpus pipeline, and every query over a whole set of tables. The documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from rowsmith.llm import language, licences, mixing, neighbours, packing, phrases, url_filter, warc

# Beside the columns of documents, some that the stages might use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, language string, kept string, n_spans long, row string, others string, copies long, identity string"
SENTENCES = ["The ship was late and the crew had to wait for it in the harbour", "They had been to the town with all of their friends", "It is not known who was at the door when she came", "He said that this was the best of the years they had"]


def made_up_docs(spark):
    pick = random.Random(5)
    texts = [". ".join([pick.choice(SENTENCES), *(f"The {pick.randrange(10**6)} of the {pick.randrange(10**6)} was in the house" for _ in range(12))]) for _ in range(60)]
    passage = " ".join(f"and then the {i} was there" for i in range(20))
    texts[10:20] = [f"{t}. {passage}" for t in texts[10:20]]
    texts += [texts[0], f"{texts[1]} again", None, "", "zq " * 60]
    rows = [(i if i != 30 else None, t, "en" if i % 5 else None, pick.choice(["a", "a", "a", "b", None]), len(t or ""), "x", "x", 7, "x", "x", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), passage


def test_every_stage(spark):
    docs, passage = made_up_docs(spark)
    given = docs.collect()
    texts = {r.doc_id: r.text for r in given}
    spoken = spark.createDataFrame(corpus_pipeline.keep_known_languages(spark, docs, "").collect(), docs.schema)
    assert Counter(map(tuple, spoken.collect())) == Counter(tuple(r) for r in given if r.doc_id not in (62, 63, 64))
    one_each = spark.createDataFrame(corpus_pipeline.keep_one_of_similar(spark, spoken, "").collect(), docs.schema)
    assert Counter(map(tuple, one_each.collect())) == Counter(tuple(r) for r in given if r.doc_id is None or r.doc_id < 60)
    cut = spark.createDataFrame(corpus_pipeline.cut_repeated_passages(spark, one_each, "").collect(), docs.schema)
    left = {r.doc_id: r for r in cut.collect()}
    assert set(left) == {r.doc_id for r in one_each.collect()}
    assert [i for i, r in left.items() if passage in r.text] == [10]
    assert all(left[i].text == texts[i] for i in range(11) if i in left)
    assert all(r.n_chars == len(r.text) and tuple(r)[5:] == ("x", "x", 7, "x", "x", 7, "x") for r in left.values())
    mixed = corpus_pipeline.mix_sources(spark, cut, "")
    assert mixed.columns == docs.columns
    uses = Counter(map(tuple, mixed.collect()))
    assert set(uses) == {tuple(r) for r in left.values()} and max(uses.values()) <= 2
    pieces = corpus_pipeline.pack_tokens(spark, cut, "").collect()
    assert {p.doc_id for p in pieces} == set(left)


def test_stages_without_documents(spark):
    docs, _ = made_up_docs(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


QUERIES = {
    "documents pages": [language.run_identify_language],
    "pages": [warc.run_archive_round_trip, url_filter.run_judge_urls],
    None: [mixing.run_mix_sources, packing.run_pack_documents, neighbours.run_nearest_neighbours, phrases.run_mine_phrases, corpus_pipeline.run],
}


@pytest.mark.parametrize(("tables", "query"), [(t, q) for t, queries in QUERIES.items() for q in queries], ids=lambda x: getattr(x, "__module__", x) or "rows")
def test_queries_over_unusual_tables(spark, data_root, tables, query):
    rows = query(spark, f"{data_root}/odd").count()
    assert rows == sum(spark.read.parquet(f"{data_root}/odd/{t}.parquet").count() for t in tables.split()) if tables else rows > 0
