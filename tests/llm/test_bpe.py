"""Byte-pair encoding against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from rowsmith.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def made_up_texts():
    pick = random.Random(9)
    letters = [*"abcdeinrst '.\n", *" aaeett", *"éß漢́² \x1c\x85", "\U0001f600", "꟎"]
    texts = [None, "", " ", "\n" * 1_000_000, " " * 1_000_000 + "x", "a" * 300_000, "<|endoftext|>", "a<|endoftext|> b <|endoftext|", "it's we'll I'M 12 3½ x²", "�\x00"]
    texts += ["".join(pick.choice(letters) for _ in range(pick.randint(1, 80))) for _ in range(2000)]
    return texts + [" ".join("".join(pick.choice("abdeghilnorstu") for _ in range(pick.randint(1, 14))) for _ in range(400)) for _ in range(30)]


def test_ids_and_texts_match_the_library(spark, path, tokenizer):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: tuple(r)[1:] for r in bpe.round_trip(docs, path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert bpe.round_trip(docs.limit(0), path).count() == 0


def test_both_ways_of_merging_agree(path, tokenizer):
    vocabulary = bpe.load_vocabulary(path)
    words = [w.encode() for text in made_up_texts()[10:600] for w in vocabulary.words(text)]
    ids, word = vocabulary.merge_together(words)
    assert [ids[word == i].tolist() for i in range(len(words))] == [vocabulary.merge(w) for w in words]


def test_ids_that_are_no_whole_text(path, tokenizer):
    vocabulary = bpe.load_vocabulary(path)
    ids = tokenizer.encode("漢字", add_special_tokens=False).ids[:-1]
    assert vocabulary.decode(np.array([*ids, 10**6])) == tokenizer.decode(ids)
