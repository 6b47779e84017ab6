"""Mining collocations: phrases of two to four words that stand together more often than their parts suggest.

Frequent phrases are found by dynamic itemset counting. Counting every phrase would shuffle mostly ones that
occur once or twice; counting one length after the other would take a pass over the corpus each. So the corpus is
dealt into shards that are scanned in a cycle, and all lengths are counted in the same scan. A longer phrase becomes
active as soon as the two phrases one word shorter that it is made of have reached the threshold. It is then
counted for one full cycle. The search ends when a full cycle activates nothing new.

Which phrases have reached the threshold is kept as a set of bits, one per phrase hash. It has a fixed size,
whatever the corpus, and goes to every task. Two phrases that share a bit only cause a needless count, so a full set costs
time, never a phrase. Because bits are only ever added, a phrase is due in a shard exactly when it is active now and was
not when the shard was last scanned.

The counts on the way are of hashes. A last scan counts the phrases found by their text, which gives the exact numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.llm import textbytes
from rowsmith.session import new_work_dir, ship_library, tidy
from rowsmith.sinks.batches import remove_folder
from rowsmith.sources import ParquetTables

LONGEST = 4
LEAST_COUNT = 30
# A phrase goes if a longer one that holds it has at least this share, in per cent, of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SHARDS = 2
NO_LANGUAGE = "und"
# Bits in the set of frequent phrases: 8 MB.
FREQUENT_BITS = 1 << 26
# Occurrences that a task counts before it hands the counts on.
COUNTED_TOGETHER = 1 << 20
# Bytes of text whose phrases are counted before they are spelled out.
SPELLED_TOGETHER = 1 << 21
# Rows that a task hands on at once. Executors hold them outside their heap.
HANDED_ON = 1 << 16

# Phrases do not reach across these; words end at them, spaces and tabs.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True

COUNTS = "phrase long, n long"
NAMED = "lang string, phrase string, n_words int, n long"


def _words(texts: pa.Array, limit: int = textbytes.BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, bytes, starts, ends, text number, whether the next word follows in the same piece)`` by block."""
    for row, data, at in textbytes.blocks(texts, limit):
        data = textbytes.LOWER[data]
        starts, ends, text = textbytes.words(data, at, WORD_ENDS)
        piece = np.searchsorted(np.flatnonzero(PIECE_ENDS[data]), starts)
        follows = np.zeros(len(starts), bool)
        follows[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        yield row, data, starts, ends, text, follows


def _phrases(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, follows: np.ndarray, language: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By length, the first words of all phrases and the phrases' hashes. ``language`` is a hash per word."""
    at = np.arange(len(starts))
    hashes = textbytes.mixed(textbytes.word_hashes(data, starts, ends) + language)
    yield at, hashes
    for _ in range(1, LONGEST):
        # A phrase is the one that starts here, and the equally long one that starts a word later.
        longer = follows[at[:-1]] & (at[1:] == at[:-1] + 1)
        hashes = textbytes.mixed(hashes[:-1][longer] * np.uint64(3) + hashes[1:][longer])
        at = at[:-1][longer]
        yield at, hashes


def _in_parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (rows.slice(first, HANDED_ON) for first in range(0, len(rows), HANDED_ON))


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(len(bits) * 64 - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _language_hashes(languages: pa.Array) -> np.ndarray:
    data = languages.cast(pa.large_binary())
    known = data.dictionary_encode()
    names = known.dictionary
    ends = np.concatenate([[0], np.cumsum([len(n.as_py()) for n in names])]).astype(np.int64)
    text = np.frombuffer(b"".join(names.to_pylist()), np.uint8)
    return textbytes.substring_hashes(textbytes.prefix_sums(text), ends[:-1], ends[1:])[known.indices.to_numpy(zero_copy_only=False)]


def scan_shard(shard: DataFrame, frequent, before, first_cycle: bool) -> DataFrame:
    """Counts of the phrases that are due in ``shard``: single words in the first cycle, and longer phrases
    whose parts are in ``frequent`` now but were not in ``before``, when the shard was last scanned."""

    def counted_rows(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(held)
        held.clear()
        found.sort()
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        n = np.diff(first, append=len(found))
        return pa.RecordBatch.from_arrays([pa.array(found[first].view(np.int64)), pa.array(n)], names=["phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, then = frequent.value, before.value
        due: list[np.ndarray] = []
        for batch in batches:
            languages = _language_hashes(batch.column("lang"))
            for row, data, starts, ends, text, follows in _words(batch.column("text")):
                active, counted = None, None
                for at, hashes in _phrases(data, starts, ends, follows, languages[row + text]):
                    if active is None:
                        if first_cycle:
                            due.append(hashes)
                    else:
                        last = np.searchsorted(shorter, at)
                        able = active[last] & active[last + 1]
                        done = counted[last] & counted[last + 1]
                        due.append(hashes[able & ~done])
                    active, counted, shorter = _has(now, hashes), _has(then, hashes), at
                if sum(map(len, due)) >= COUNTED_TOGETHER:
                    yield from _in_parts(counted_rows(due))
        if due:
            yield from _in_parts(counted_rows(due))

    return shard.mapInArrow(tidy(run), COUNTS)


def frequent_phrases(docs: DataFrame, least: int, shards: int, size: int = FREQUENT_BITS) -> np.ndarray:
    """The set of bits of all words and phrases that occur ``least`` times or more.

    ``docs`` has ``lang`` and ``text``, both without nulls. ``size`` is the number of bits, a power of two from 64 on.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    bits = np.zeros(size // 64, np.uint64)
    # What each of the last scans knew, the oldest first; sharing it with the tasks once serves two scans.
    known = [spark.sparkContext.broadcast(bits)] * (shards + 1)
    step, quiet, waiting = 0, 0, None
    while quiet < shards:
        shard = docs.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
        found = scan_shard(shard, known[-1], known[-1 - shards], step < shards).withColumn("since", F.lit(step))
        if waiting is not None:
            found = found.union(waiting)
        found = found.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        found.write.parquet(f"{work}/{step}")
        found = spark.read.parquet(f"{work}/{step}")
        place = F.col("phrase").bitwiseAND(size - 1)
        words = found.where(F.col("n") >= least).groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(phrase & 63 as int))")).alias("bits")).toArrow()
        bits = bits.copy()
        bits[words.column("at").to_numpy()] |= words.column("bits").to_numpy().view(np.uint64)
        quiet = quiet + 1 if (bits == known[-1].value).all() else 0
        if known[0] is not known[1]:
            known[0].unpersist()
        known = [*known[1:], spark.sparkContext.broadcast(bits) if not quiet else known[-1]]
        # A phrase that has not reached the threshold goes on until its cycle is complete.
        waiting = found.where((F.col("n") < least) & (F.col("since") > step + 1 - shards))
        if step:
            remove_folder(spark, f"{work}/{step - 1}")
        step += 1
    remove_folder(spark, f"{work}/{step - 1}")
    return bits


def count_phrases(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(lang, phrase, n_words, n)``: exact counts of the phrases in ``frequent``. The row with ``n_words`` 0 has the
    number of all words of its language."""
    bits = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted_rows(lang: pa.Array, phrase: pa.Array, n_words: int, n: np.ndarray) -> pa.RecordBatch:
        columns = [lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(np.full(len(n), n_words, np.int32)), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n_words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column("lang").cast(pa.large_string()).dictionary_encode()
            languages, names = _language_hashes(batch.column("lang")), named.indices.to_numpy()
            for row, data, starts, ends, text, follows in _words(batch.column("text"), SPELLED_TOGETHER):
                letters = data[~WORD_ENDS[data]]
                at = np.concatenate([[0], np.cumsum(ends - starts)])
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)).dictionary_encode()
                name, number = names[row + text], words.indices.to_numpy()
                spoken, n = np.unique(name, return_counts=True)
                yield counted_rows(named.dictionary.take(pa.array(spoken)), pa.nulls(len(n), pa.string()), 0, n)
                for n_words, (first, hashes) in enumerate(_phrases(data, starts, ends, follows, languages[row + text]), 1):
                    first = first[_has(bits.value, hashes)]
                    # Equal phrases are equal word numbers, so each is spelled out once.
                    table = pa.table({"lang": name[first]} | {f"word{k}": number[first + k] for k in range(n_words)})
                    table = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")])
                    spelled = [words.dictionary.take(pa.array(table.column(f"word{k}").to_numpy())) for k in range(n_words)]
                    phrase = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string()))
                    yield from _in_parts(counted_rows(named.dictionary.take(pa.array(table.column("lang").to_numpy())), phrase, n_words, table.column("count_all").to_numpy()))

    return docs.mapInArrow(tidy(run), NAMED).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))


def score_phrases(counts: DataFrame, least: int, absorbed: int) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of the phrases in ``counts`` that no longer one absorbs.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score,
    ``2000000 * a / (l + r)`` rounded down.
    """
    enough = counts.where((F.col("n_words") > 0) & (F.col("n") >= least))
    part = enough.select("lang", F.col("phrase").alias("part"), F.col("n").alias("n_part"))
    candidates = enough.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    head, tail = F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), F.array_join(F.slice("words", F.col("k") + 1, F.col("n_words") - F.col("k")), " ")
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", head.alias("head"), tail.alias("tail"))
    cuts = cuts.join(part.select("lang", F.col("part").alias("head"), F.col("n_part").alias("l")), ["lang", "head"])
    cuts = cuts.join(part.select("lang", F.col("part").alias("tail"), F.col("n_part").alias("r")), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    # Every shorter phrase of two words or more inside a candidate, with the most occurrences of one around it.
    spans = F.expr("flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), at -> array_join(slice(words, at, size), ' '))))")
    inside = candidates.where("n_words > 2").select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(cut.a as decimal(20, 0)) * {absorbed}"))
    return kept.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, absorbed: int = ABSORBED_PERCENT, shards: int = SHARDS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` collocations of every language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. A-Z is lower-cased, words end at spaces
    and tabs, and phrases do not reach across punctuation or line ends. Only phrases that occur ``least`` times or more
    count. A null text is empty, a null language is ``und``; repeated rows count each. ``n`` is the number
    of all words of the language. Ties go to the more frequent phrase, then to the smaller one in byte
    order. Without frequent phrases, as in an empty table, the result is empty.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    path = f"{new_work_dir(spark, 'phrases')}/counts"
    count_phrases(docs, frequent_phrases(docs, least, shards)).where((F.col("n_words") == 0) | (F.col("n") >= least)).write.parquet(path)
    counts = spark.read.parquet(path)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts, least, absorbed).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("n_words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return mine_phrases(ParquetTables(spark, tables_dir)("documents"))
