"""Finding runs: stretches of text that repeat a short sequence of words over and over.

Loops of this kind come from broken page templates, log output and generators that got stuck. A run with
period p is a maximal stretch in which words p apart are the same and no smaller distance does as well.
It is found from its own repetitions:

1. *Seeds.* A run of at least ``LEAST_TIMES`` periods overlaps itself, moved by one period, in a minimum
   number of words. Substrings of that size are indexed per text, and neighbouring occurrences of one are a
   pair whose distance is the *lag*. Periods are dealt into classes of growing size, each with an index of
   its own. A class ends where the substrings would no longer be long enough for neighbouring occurrences
   to be exactly one period apart.
2. *Diagonals.* The pairs of one lag lie on one diagonal. In order of their places, each pair either moves on
   how far that lag is covered by one word, or starts a new stretch, so no stretch is extended twice.

Words and substrings are named by whole numbers that are equal for equal words only, so there are no false
matches. A substring that occurs once in its text is dropped at once, and with it all longer ones there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm import textbytes
from rowsmith.session import ship_library

# A run has at least so many words, and at least so many times its period.
LEAST_WORDS = 6
LEAST_TIMES = 4

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def _least_length(period):
    return np.maximum(LEAST_WORDS, LEAST_TIMES * period)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys`` in stable order, and where a new key begins there."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.concatenate([[True], ordered[1:] != ordered[:-1]])


def _joined(names: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a name has another ``apart`` places on, and a number for each pair of names."""
    at = np.flatnonzero((names[: len(names) - apart] >= 0) & (names[apart:] >= 0))
    return at, names[at] * (len(names) + 1) + names[at + apart]


def _repeated_names(at: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """A name per place, equal for equal keys; -1 where the key occurs once or there is none."""
    names = np.full(n, -1, np.int64)
    if len(at):
        order, begins = _grouped(keys)
        again = ~begins | ~np.append(begins[1:], True)
        names[at[order[again]]] = np.cumsum(begins)[again]
    return names


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of every run, by start and period.

    ``words`` are numbers that stand for the words of several texts in a row; ``text`` is the number of
    each word's text. Runs do not cross texts.
    """
    n = len(words)
    names = _repeated_names(np.arange(n), words * (int(text[-1]) + 1 if n else 1) + text, n)
    found = [np.zeros((3, 0), np.int64)]
    named, period = 1, 1
    while True:
        # Every run of this class's periods meets its own copy, one period on, in ``size`` words or more.
        size = int(min(_least_length(p) - p for p in (period, period + 1)))
        last_period = (size + 1) // 2
        while named * 2 <= size and named < n:
            names = _repeated_names(*_joined(names, named), n)
            named *= 2
        if size >= n or not (names >= 0).any():
            break
        at, keys = _joined(names, size - named) if size > named else (np.flatnonzero(names >= 0), names[names >= 0])
        if len(at):
            order, begins = _grouped(keys)
            place = at[order]
            lag = np.diff(place, prepend=0)
            pair = ~begins & (lag >= period) & (lag <= last_period)
            place, lag = place[pair], lag[pair]
            order = np.lexsort((place, lag))
            place, lag = place[order], lag[order]
            opens = np.ones(len(place), bool)
            opens[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
            start, lag = (place - lag)[opens], lag[opens]
            length = place[np.append(opens[1:], True)[: len(place)]] + size - start
            long = length >= _least_length(lag)
            found.append(np.stack([start, length, lag])[:, long])
        period = last_period + 1
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words."""
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[~textbytes.SPACES[data]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


@F.arrow_udf(FOUND)
def _search(texts: pa.Array) -> pa.Array:
    counts, ends, runs, collapsed = [], [np.zeros(1, np.int64)], [], []
    for _, data, at in textbytes.blocks(texts):
        starts, stops, text = textbytes.words(data, at)
        first = np.searchsorted(text, np.arange(len(at)))
        counts.append(np.diff(first))
        start, length, period = find_runs(_word_numbers(data, starts, stops), text)
        owner = text[start]
        ends.append(ends[-1][-1] + np.searchsorted(owner, np.arange(1, len(at))))
        runs.append(np.stack([start - first[owner], length, period]))
        # Everything after a run's first period goes.
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        keep = np.cumsum(depth[:-1]) == 0
        raw = data.tobytes()
        for i, j in zip(first[:-1], first[1:], strict=True):
            kept = keep[i:j]
            collapsed.append(b" ".join(raw[a:b] for a, b in zip(starts[i:j][kept].tolist(), stops[i:j][kept].tolist(), strict=True)).decode())
    columns = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.int64)
    entries = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=[pa.field(f.name, pa.int64()) for f in RUN])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), entries)
    words = pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
    return pa.StructArray.from_arrays([words, lists, pa.array(collapsed, pa.string())], names=["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct for each text: ``n_words``; ``runs``, an array of ``(start, length, period)`` in words, by
    start and period; and ``collapsed``, the text with one period left of every run.

    Words end at ASCII white space and compare exactly; in ``collapsed`` one space is between them. Where
    runs overlap, a word goes if any of them drops it. A null or empty text has no words, no runs and an
    empty ``collapsed``. A text is searched as a whole, in memory that grows with its length.
    """
    return _search(text.cast("string"))


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one period left of every run in the column ``text``. A text without runs, or null, stays as it is."""
    ship_library(docs.sparkSession)
    found = periodic_runs(F.col(f"`{text}`"))
    return docs.withColumn(text, F.when(F.size(found["runs"]) > 0, found["collapsed"]).otherwise(F.col(f"`{text}`")))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how many runs it has, the one with the most repetitions, and
    digests of all runs and of the collapsed text.

    Repetitions are length over period, compared exactly. Of equal ones the first wins, then the one with
    the smaller period. ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths, rounded down)
    are null without runs. Other columns are ignored; an empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def order(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")

    best = F.try_element_at(F.array_sort("runs", order), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
