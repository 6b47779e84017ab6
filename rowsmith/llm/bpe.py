"""Byte-pair encoding and decoding of whole texts, by guessing first and checking the guess.

Merging pairs one after another is the slow part of byte-pair encoding. Here a word is first cut greedily,
always taking the longest token that fits. A sequence of tokens is what merging would give exactly if
every two neighbours would stay apart when merged on their own, so each guess is checked pair by pair, for all
words of a block at once. Only words with a pair that fails are merged step by step.

Two neighbours stay apart if no merge across their border ever had its turn. The check runs backwards: the
token made last is taken apart, and the two pieces that then meet must not have a merge of their own that
came first.

The vocabulary is a JSON file of the ``tokenizers`` library with a byte-level BPE model. Its own splitter
says which characters are letters, digits and white space; characters are compared with it once each.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.session import ship_library
from rowsmith.sources import ParquetTables

VOCABULARY = "byte_bpe_50k.json"

# Splits a text into the words within which bytes are merged: letters, digits or signs with a space before
# them, common English endings, and white space.
SPLIT = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Letters of text encoded at once, and words whose ids a task remembers.
BLOCK_LETTERS = 1 << 19
REMEMBERED_WORDS = 1 << 18
# Longer words are merged with a queue, shorter ones many at a time.
SHORT_WORD = 64

_NEVER = np.iinfo(np.int64).max
# Bytes are searched as Latin-1 letters; this one is none of them.
_BETWEEN = "\u0100"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The tokens and merges in the file at ``path``."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        model, splitter = given["model"], given["pre_tokenizer"]
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(o) for o in options) or given["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        letters = byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in model["vocab"]}
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        texts: list[bytes | None] = [None] * size
        for token, i in model["vocab"].items():
            texts[i] = spelled[token]
        for token, i in self.special.items():
            texts[i] = token.encode()
        self.texts = pa.array(texts, pa.large_binary())

        # Per token, the order of the merge that makes it and what it merges; single bytes have none.
        self.made, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for turn, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (model["vocab"][left], model["vocab"][right]), model["vocab"][left + right]
            self.merges[pair] = (turn, whole)
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = turn, *pair
        pairs = np.array([(left * size + right, *merge) for (left, right), merge in self.merges.items()], np.int64).reshape(-1, 3)
        self._keys, self._turns, self._wholes = np.vstack([pairs[np.argsort(pairs[:, 0])], [_NEVER, _NEVER >> 2, 0]]).T.copy()
        self.bytes = np.array([model["vocab"][c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        # Tokens that merging their own bytes gives back. Others are never guessed.
        merged = np.flatnonzero(self.made >= 0)
        merged = merged[self.apart(self.left[merged], self.right[merged], self.made[merged])]
        whole = {*self.bytes.tolist(), *merged.tolist()}
        self._longest = ahocorasick.Automaton()
        for i in whole:
            self._longest.add_word(texts[i].decode("latin-1"), i)
        self._longest.make_automaton()

        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        self._settled: set[str] = set()
        self._known: dict[str, bytes] = {}

    def apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves a border between each two neighbours, until turn ``before`` if given."""
        size = len(self.made)
        stays = np.ones(len(left), bool)
        open_pairs = np.arange(len(left))
        # Twice the turn, and one more if a merge of the same turn across the border comes first: those go from left to right.
        limit = np.full(len(left), _NEVER) if before is None else before * 2
        while len(open_pairs):
            key = left * size + right
            at = np.searchsorted(self._keys, key)
            crossed = (self._keys[at] == key) & (self._turns[at] * 2 < limit)
            stays[open_pairs[crossed]] = False
            later_left = self.made[left] > self.made[right]
            limit = np.where(later_left, self.made[left] * 2, self.made[right] * 2 + 1)
            going = ~crossed & (limit >= 0)
            left, right = np.where(later_left, self.right[left], left), np.where(later_left, right, self.left[right])
            left, right, limit, open_pairs = left[going], right[going], limit[going], open_pairs[going]
        return stays

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens that fit, from left to right: ``(ids, number of the word)``."""
        joined = _BETWEEN.join([w.decode("latin-1") for w in words])
        found = np.fromiter(self._longest.iter_long(joined), np.dtype("i8,i8"))
        ends = np.cumsum([len(w) + 1 for w in words])
        return found["f1"], np.searchsorted(ends, found["f0"], "right")

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the earliest merge first, and of equal ones the leftmost."""
        ids: list[int] = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        waiting = [(self.merges[pair][0], i, *pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if j >= len(ids) or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j] = self.merges[left, right][1], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(waiting, (self.merges[ids[a], ids[b]][0], a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def merge_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many words: ``(ids, number of the word)``. Each round does one merge in every word."""
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = [(ids[:0], word[:0])]
        while len(ids):
            n, size = len(ids), len(self.made)
            key = np.append(ids[:-1] * size + ids[1:], -1)
            at = np.searchsorted(self._keys, key)
            able = self._keys[at] == key
            able[:-1] &= word[1:] == word[:-1]
            # The earliest merge of each word, and of equal ones the leftmost.
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            first = np.minimum.reduceat(np.where(able, self._turns[at] * n + np.arange(n), _NEVER), begins)
            going = first < _NEVER
            place = first[going] % n
            ids[place] = self._wholes[at[place]]
            going = np.repeat(going, np.diff(np.append(begins, n)))
            done.append((ids[~going], word[~going]))
            going[place + 1] = False
            ids, word = ids[going], word[going]
        ids, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def learn(self, words: list[str]) -> None:
        """Encode words that the task does not know yet."""
        raw = [w.encode() for w in words]
        ids, word = self.guess(raw)
        inside = np.flatnonzero(word[1:] == word[:-1])
        failed = np.unique(word[inside[~self.apart(ids[inside], ids[inside + 1])]]).tolist()
        short = [i for i in failed if len(raw[i]) <= SHORT_WORD]
        self._remember(words, ids, word)
        self._remember([words[i] for i in short], *self.merge_together([raw[i] for i in short]))
        for i in failed:
            if len(raw[i]) > SHORT_WORD:
                self._known[words[i]] = np.array(self.merge(raw[i]), "<u4").tobytes()

    def _remember(self, words: list[str], ids: np.ndarray, word: np.ndarray) -> None:
        raw = ids.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        self._known.update((w, raw[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))

    def words(self, text: str) -> list[str]:
        """``text`` cut into the words that are encoded on their own."""
        for c in set(text) - self._settled:
            sample = f"a{c}1!{c} b"
            if [at for _, at in self._splitter.pre_tokenize_str(sample)] != [m.span() for m in SPLIT.finditer(sample)]:
                # The splitter counts this character to another class than the pattern does.
                return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
            self._settled.add(c)
        return SPLIT.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers. Special tokens in a text are recognised."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
            self._known.update((token, np.array([i], "<u4").tobytes()) for token, i in self.special.items())
        cut = []
        for text in texts:
            if any(token in text for token in self.special):
                cut.append([w for part in self._specials.split(text) for w in ([part] if part in self.special else self.words(part))])
            else:
                cut.append(self.words(text))
        self._known.update((token, np.array([i], "<u4").tobytes()) for token, i in self.special.items() if token not in self._known)
        new = {w for words in cut for w in words if w not in self._known}
        if new:
            self.learn([*new])
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Ids outside the vocabulary are passed over; bytes that are not UTF-8 become U+FFFD."""
        found = self.texts.take(pa.array(ids[ids < len(self.texts)]))
        ends = np.frombuffer(found.buffers()[1], np.int64)
        return (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[: ends[len(found)]].decode("utf-8", "replace")


@functools.cache
def load_vocabulary(path: str) -> Vocabulary:
    """One per path and Python process."""
    return Vocabulary(path)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    held, letters = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        letters += len(held[-1])
        if letters >= BLOCK_LETTERS:
            yield held
            held, letters = [], 0
    yield held


def encode_text(text: Column, vocabulary: str) -> Column:
    """The token ids of each text as little-endian unsigned 32-bit numbers in one binary value.

    They are the ids that the ``tokenizers`` library gives without adding special tokens; those that stand
    in a text are recognised. A null or empty text has none. ``vocabulary`` is the path of the JSON file,
    which every executor must be able to read.
    """

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        known = load_vocabulary(vocabulary)
        return pa.array([ids for block in _blocks(texts) for ids in known.encode(block)], pa.binary())

    # Declared so that Spark never encodes a text again for each use of its ids.
    return encode.asNondeterministic()(text.cast("string"))


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The text of each value of ``encode_text``. Null stays null; special tokens are kept."""

    @F.arrow_udf(T.StringType())
    def decode(values: pa.Array) -> pa.Array:
        known = load_vocabulary(vocabulary)
        return pa.array([known.decode(np.frombuffer(v.as_buffer(), "<u4")) if v.is_valid else None for v in values], pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` per row of ``docs`` (``doc_id``, ``text``): every
    text encoded, and decoded again from its ids. Other columns are ignored; an empty table gives an empty result."""
    ship_library(docs.sparkSession)
    encoded = docs.select("doc_id", encode_text(F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_ids(F.col("ids"), vocabulary).alias("decoded"))
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded with the vocabulary in the folder that TOKENIZER_DIR names."""
    return round_trip(ParquetTables(spark, tables_dir)("documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
