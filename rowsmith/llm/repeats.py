"""Removing repeated passages: every byte that an equal string of 100 bytes has covered before.

Strings are compared through a suffix order built column by column, one symbol of every string per
round, with the common prefixes of neighbours kept up to date (Bauer, Cox and Rosone's construction
for collections of short strings). Documents are long, so they are first cut into short strings that
can be ordered apart from each other:

1. *Anchors.* Of the 25-byte substrings in a 100-byte window, the one with the least hash is the
   window's anchor. Equal windows have equal anchors at equal places, wherever they occur.
2. Only anchors that occur twice or more can belong to a repeat. The others, most of the text, are
   dropped after a count. The hottest anchors are found beforehand, so that their places need no count.
3. *Fragments.* Around each remaining anchor, the bytes of all windows that have it as their anchor
   form one fragment. Equal fragments within a task are reduced to the first before the shuffle.
4. Fragments meet by anchor and are lined up on it. From the last column to the first, each round
   reads one column of symbols from a sequential file, inserts it in front of every fragment's
   suffix, and updates order and common prefixes. Windows that are equal are then neighbours with a
   common prefix of 100; all but the earliest in the corpus are repeats.
5. The repeated stretches go back to their documents, which are cut there.

Copies of a whole document are found by their digest before all that. They go as one stretch, and only
the first of them takes part. Documents are shuffled by ``doc_id`` once; both joins with them reuse that
shuffle.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rowsmith.llm import textbytes
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.session import new_work_dir, ship_library, tidy
from rowsmith.sources import ParquetTables

MATCH_BYTES = 100
# Fragments ordered at once in a task.
ORDER_ROWS = 1 << 15
# Fragments put into columns at once.
PLACED_ROWS = 1 << 11
# Windows around a frequent anchor are dealt into several fragments by their distance from it. Each has
# the bytes that all its windows cover for a key, so that unrelated surroundings do not meet. Pairs are
# (least occurrences, windows in a fragment); a fragment of one window meets equal strings only.
FREQUENT_ANCHORS = [(1 << 10, 38), (1 << 16, 1)]

# Anchors counted together to find hot ones, and how many of those every task knows.
COUNTED_TOGETHER = 1 << 20
KNOWN_HOT = 1 << 17

ANCHORS = "doc_id long, anchor long, place int, level int"
FRAGMENTS = "meet long, doc_id long, version long, first int, place int, bytes binary, length int"
SPANS = "doc_id long, version long, begin int, end int"


def window_anchors(sums: np.ndarray, offsets: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor hash, its place, first window, last window)`` of each run of windows that share an
    anchor. Places and windows are positions in the block."""
    size = match // 4
    span = match - size + 1
    hashes = textbytes.window_hashes(sums, size)
    n = len(hashes) - span + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    # The low bits hold the position, so a minimum also tells where it is, leftmost first.
    bits = np.uint64(len(hashes).bit_length())
    least, width = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:n], least[span - width : span - width + n])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.ones(n, bool)
    for end in offsets[1:]:
        whole[max(0, end - match + 1) : end] = False
    changes = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(whole & np.concatenate([[True], changes]))
    last = np.flatnonzero(whole & np.concatenate([changes, [True]]))
    return hashes[place[first]], place[first], first, last


def _level(occurrences: Column) -> Column:
    """The number of entries of FREQUENT_ANCHORS that an anchor reaches."""
    return sum(((occurrences >= least).cast("int") for least, _ in FREQUENT_ANCHORS), F.lit(0))


def hot_anchors(docs: DataFrame, match: int, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent anchors, and their levels.

    Anchors are counted where they occur twice within COUNTED_TOGETHER. So one that is missing here has few
    occurrences in each part of the corpus, and counting it needs one small row for each. The counts are written to ``path``.
    """

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["anchor", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, data, at in textbytes.blocks(batch.column("text")):
                held.append(window_anchors(textbytes.prefix_sums(data), at, match)[0])
                n += len(held[-1])
                if n >= COUNTED_TOGETHER:
                    yield repeated(held)
                    held, n = [], 0
        if held:
            yield repeated(held)

    counted = docs.select("text").mapInArrow(tidy(run), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counted.where(F.col("n") >= FREQUENT_ANCHORS[0][0]).select("anchor", F.length(F.bin("n")).alias("size"), _level(F.col("n")).alias("level")).write.parquet(path)
    counted = docs.sparkSession.read.schema("anchor long, size int, level int").parquet(path)
    least, known = 64, 0
    for r in sorted(counted.groupBy("size").count().collect(), key=lambda r: -r["size"]):
        known += r["count"]
        if known > KNOWN_HOT:
            break
        least = r["size"]
    table = counted.where(F.col("size") >= least).orderBy("anchor").toArrow()
    return table.column("anchor").to_numpy(), table.column("level").to_numpy()


def find_anchors(docs: DataFrame, match: int, hot) -> DataFrame:
    """``(doc_id, anchor, place, level)`` of every anchor of every text.

    ``level`` is 0 unless the anchor is in ``hot``. Then nothing has to be counted any more, and ``anchor``
    is a number that spreads its places evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, levels = hot.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, at in textbytes.blocks(batch.column("text")):
                anchor, place, _, _ = window_anchors(textbytes.prefix_sums(data), at, match)
                anchor = anchor.view(np.int64)
                owner = np.searchsorted(at, place, "right") - 1
                doc, place = ids[row + owner].astype(np.int64), place - at[owner]
                level = np.zeros(len(anchor), np.int32)
                if len(known):
                    found = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
                    level = np.where(known[found] == anchor, levels[found], 0).astype(np.int32)
                    anchor = np.where(level > 0, textbytes.mixed(anchor.view(np.uint64) + textbytes.mixed(doc.view(np.uint64)) + place.view(np.uint64)).view(np.int64), anchor)
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(anchor), pa.array(place.astype(np.int32)), pa.array(level)], names=["doc_id", "anchor", "place", "level"])

    return docs.mapInArrow(tidy(run), ANCHORS)


def cut_fragments(docs: DataFrame, match: int) -> DataFrame:
    """The fragments around the anchors in ``places``, each ``place * 4 + level`` with the level of
    FREQUENT_ANCHORS that the anchor reaches, or 0.

    A fragment equal to an earlier one of the same block comes without bytes: all of it is a repeat.
    """
    steps = [match, *(windows for _, windows in FREQUENT_ANCHORS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            versions = batch.column("version").to_numpy(zero_copy_only=False)
            listed = batch.column("places").flatten().to_numpy(zero_copy_only=False)
            counts = pc.list_value_length(batch.column("places")).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
            for row, data, at in textbytes.blocks(batch.column("text")):
                sums = textbytes.prefix_sums(data)
                anchor, place, first, last = window_anchors(sums, at, match)
                n = len(at) - 1
                wanted = listed[ends[row] : ends[row + n]]
                wanted = np.unique((np.repeat(at[:-1], counts[row : row + n]) * 4) + wanted)
                found = np.minimum(np.searchsorted(wanted, place * 4), max(0, len(wanted) - 1))
                known = (wanted[found] >> 2 == place) if len(wanted) else np.zeros(len(place), bool)
                anchor, place, first, last = (x[known] for x in (anchor, place, first, last))
                step = np.array(steps)[wanted[found[known]] & 3] if len(wanted) else place
                # Windows of one fragment have distances from the anchor in one run of ``step``.
                nearest, farthest = (place - last) // step if len(place) else place, (place - first) // step if len(place) else place
                parts = farthest - nearest + 1
                part = np.repeat(nearest - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
                anchor, place, first, last, step = (np.repeat(x, parts) for x in (anchor, place, first, last, step))
                core_from, core_to = place - part * step, place - (part + 1) * step + 1 + match
                first, last = np.maximum(first, place - (part + 1) * step + 1), np.minimum(last, core_from)
                stop = last + match
                split = step < match
                meet = anchor.copy()
                meet[split] = textbytes.substring_hashes(sums, core_from[split], core_to[split])
                meet = meet.view(np.int64)
                content = textbytes.substring_hashes(sums, first, stop)
                owner = np.searchsorted(at, first, "right") - 1
                doc = ids[row + owner].astype(np.int64)
                order = np.lexsort((first - at[owner], doc, content))
                again = np.zeros(len(order), bool)
                same = content[order][1:] == content[order][:-1]
                # Repeated rows of one document are not repeats of each other.
                leader = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0)) if len(order) else order
                lead = order[leader]
                again[order] = (doc[order] != doc[lead]) | ((first - at[owner])[order] != (first - at[owner])[lead])
                # Nothing has to meet these rows any more, so they are spread evenly.
                meet = np.where(again, textbytes.mixed(doc.view(np.uint64) + first.view(np.uint64)).view(np.int64), meet)
                cuts = [None if a else data[b:e].tobytes() for a, b, e in zip(again, first, stop, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(meet), pa.array(doc), pa.array(versions[row + owner].astype(np.int64)), pa.array((first - at[owner]).astype(np.int32)),
                     pa.array((place - at[owner]).astype(np.int32)), pa.array(cuts, pa.binary()), pa.array((stop - first).astype(np.int32))],
                    names=["meet", "doc_id", "version", "first", "place", "bytes", "length"],
                )

    return docs.mapInArrow(tidy(run), FRAGMENTS)


def repeated_windows(group: np.ndarray, rank: np.ndarray, before: np.ndarray, texts: pa.Array, match: int) -> tuple[np.ndarray, int]:
    """``(repeats, columns)``: per fragment and column, whether the window that starts there equals one
    of a lower rank. Column ``columns - 1`` is where all anchors stand.

    ``group`` is sorted; ``before`` counts the bytes a fragment has before its anchor.
    """
    n, columns = len(group), int(before.max()) + 1
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    start = columns - 1 - before
    width = int((start + sizes).max())
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    symbols = np.zeros((width, n), np.uint8)
    # Some fragments at a time: their bytes' places take many times the room of the bytes.
    for i in range(0, n, PLACED_ROWS):
        some = slice(i, min(i + PLACED_ROWS, n))
        places = np.arange(at[some.start], at[some.stop]) - np.repeat(at[some] - start[some], sizes[some])
        symbols[places, np.repeat(np.arange(some.start, some.stop), sizes[some])] = data[at[some.start] : at[some.stop]]
    repeats = np.zeros((n, columns), bool)
    with tempfile.TemporaryFile() as file:
        file.write(symbols[::-1].tobytes())
        del symbols
        file.seek(0)
        # The fragments by the suffix that starts at the current column, and for each the first column
        # in which it differs from the one before it.
        order, differs = np.arange(n), np.full(n, width, np.int64)
        opens = np.concatenate([[True], group[1:] != group[:-1]])
        differs[opens] = -1
        group = np.cumsum(opens)
        for column in range(width - 1, -1, -1):
            inserted = np.frombuffer(file.read(n), np.uint8)[order]
            key = group[order] * 256 + inserted
            moved = np.argsort(key, kind="stable")
            key = key[moved]
            previous, current = moved[:-1], moved[1:]
            common = differs[np.maximum(current, 0)]
            apart = np.flatnonzero((key[1:] == key[:-1]) & (current != previous + 1))
            if len(apart):
                # The common prefix of two suffixes is the least between them in the old order.
                bounds = np.stack([previous[apart] + 1, current[apart] + 1], axis=1).ravel()
                common[apart] = np.minimum.reduceat(np.append(differs, width), bounds)[::2]
            differs = np.concatenate([[-1], np.where(key[1:] == key[:-1], common, np.where(key[1:] >> 8 == key[:-1] >> 8, column, -1))])
            order = order[moved]
            if column < columns:
                begins = np.flatnonzero(differs < column + match)
                holds = (start[order] <= column) & (column + match <= (start + sizes)[order])
                ranks = np.where(holds, rank[order], n)
                least = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, n)))
                repeats[order, column] = holds & (ranks > least)
    return repeats, columns


def _spans_of(rows: pa.Table, match: int) -> pa.RecordBatch:
    """The repeated stretches among complete groups of fragments."""
    doc, version, first, place, length = (rows.column(c).to_numpy() for c in ("doc_id", "version", "first", "place", "length"))
    known = rows.column("bytes").is_null().to_numpy()
    outputs = [(doc[known], version[known], first[known], (first + length)[known])]
    open_rows = np.flatnonzero(~known)
    if len(open_rows) > 1:
        d, v, f, p = (x[open_rows] for x in (doc, version, first, place))
        by_place = np.lexsort((v, p, d))
        ahead = np.zeros(len(d), bool)
        ahead[1:] = (d[by_place][1:] != d[by_place][:-1]) | (p[by_place][1:] != p[by_place][:-1]) | (v[by_place][1:] != v[by_place][:-1])
        rank = np.empty(len(d), np.int64)
        rank[by_place] = np.cumsum(ahead)
        texts = rows.column("bytes").take(pa.array(open_rows)).combine_chunks()
        repeats, columns = repeated_windows(rows.column("meet").to_numpy()[open_rows], rank, (p - f).astype(np.int64), texts, match)
        framed = np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8)
        row, begin = np.nonzero(np.diff(framed, axis=1) == 1)
        end = np.nonzero(np.diff(framed, axis=1) == -1)[1]
        shift = p[row] - (columns - 1)
        outputs.append((d[row], v[row], begin + shift, end - 1 + match + shift))
    d, v, b, e = (np.concatenate(x) for x in zip(*outputs, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(d, pa.int64()), pa.array(v, pa.int64()), pa.array(b.astype(np.int32)), pa.array(e.astype(np.int32))], names=["doc_id", "version", "begin", "end"])


def order_fragments(fragments: DataFrame, match: int) -> DataFrame:
    """``(doc_id, version, begin, end)`` of every stretch whose windows all occur earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append(batch)
            count += len(batch)
            if count < ORDER_ROWS:
                continue
            rows = pa.Table.from_batches(waiting)
            meet = rows.column("meet").to_numpy()
            whole = int(np.searchsorted(meet, meet[-1], "left"))
            if whole:
                yield _spans_of(rows.slice(0, whole), match)
                rows = rows.slice(whole)
            waiting, count = rows.to_batches(), len(rows)
        if count:
            yield _spans_of(pa.Table.from_batches(waiting), match)

    return fragments.repartition("meet").sortWithinPartitions("meet").mapInArrow(tidy(run), SPANS)


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())]))
def without_spans(texts: pa.Array, versions: pa.Array, spans: pa.Array, whole: pa.Array) -> pa.Array:
    """Each text's bytes outside the spans of its own version, and how many stretches were cut. With ``whole``,
    what is left of characters that a cut divides goes too."""
    kept, cuts = [], []
    for row, data, at in textbytes.blocks(texts):
        for i in range(len(at) - 1):
            text, own = data[at[i] : at[i + 1]], spans[row + i]
            stretches = 0
            if own.is_valid and len(own.values):
                version, begin, end = (x.to_numpy(zero_copy_only=False) for x in own.values.flatten())
                mine = version == versions[row + i].as_py()
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, begin[mine], 1)
                np.add.at(depth, end[mine], -1)
                gone = np.cumsum(depth)[:-1] > 0
                stretches = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                text = text[~gone]
            left = text.tobytes()
            kept.append(left.decode("utf-8", "ignore").encode() if stretches and whole[row + i].as_py() else left)
            cuts.append(stretches)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(cuts, pa.int64())], names=["kept", "n_spans"])


def find_copies(docs: DataFrame, match: int) -> DataFrame:
    """``(doc_id, version, size)`` of the documents whose whole text a smaller ``doc_id`` has too.

    A ``doc_id`` that stands for several texts is left out; its texts are compared like all others.
    """
    path = new_work_dir(docs.sparkSession, "copies")
    digests = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= match)).select("doc_id", F.sha2("text", 256).alias("digest"), F.xxhash64("text").alias("version"), F.octet_length("text").alias("size"))
    digests.write.parquet(path)
    digests = docs.sparkSession.read.parquet(path)
    one_text = digests.groupBy("doc_id").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"), F.min("version").alias("version"), F.min("size").alias("size")).where("digest = other")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    return one_text.join(first, "digest").where("doc_id != first").select("doc_id", "version", "size")


def remove_repeats(docs: DataFrame, match: int = MATCH_BYTES, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of ``text`` that no earlier string of ``match`` bytes
    covers, and ``n_spans``, the stretches that were cut. A cut can fall inside a character. With
    ``whole_characters`` what is left of such ones goes too, so that ``kept`` can be cast to a string.

    Earlier means a smaller ``doc_id``, or an earlier place in the same document. Every text is judged
    as it came, so a string still counts as earlier where it was cut itself. A null text is empty.
    Rows without ``doc_id`` are neither cut nor compared. Equal rows count as one document and are cut
    alike; if texts differ under one ``doc_id``, the earlier place counts as the earlier string. The
    input may not have columns of the two new names; other columns are kept.
    """
    ship_library(docs.sparkSession)
    others = {c: f"given_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    key, text = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    given = (F.col(f"`{c}`").alias(x) for c, x in others.items())
    rows = docs.select(key, text, *given).withColumn("version", F.xxhash64("text")).repartition("doc_id")
    copies = broadcast_if_small(find_copies(docs.select(key, text), match))

    texts = docs.select(key, text).where("doc_id is not null").join(copies.select("doc_id"), "doc_id", "left_anti")
    hot = docs.sparkSession.sparkContext.broadcast(hot_anchors(docs.select(text), match, new_work_dir(docs.sparkSession, "anchors")))
    anchors = find_anchors(texts, match, hot).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
    level = F.when(F.col("level") > 0, F.col("level")).otherwise(_level(F.col("n")))
    places = anchors.where("level > 0 or n > 1").groupBy("doc_id").agg(F.collect_list(F.col("place").cast("long") * 4 + level).alias("places"))
    # Both joins with the documents are outer joins of all columns, so that they share one shuffle.
    fragments = cut_fragments(rows.join(places, "doc_id", "left"), match)
    spans = order_fragments(fragments, match).union(copies.select("doc_id", "version", F.lit(0), "size"))
    spans = spans.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("version", "begin", "end")).alias("spans"))
    cut = rows.join(spans, F.col("doc_id") == F.col("cut_id"), "left").withColumn("cut", without_spans(F.col("text"), F.col("version"), F.col("spans"), F.lit(whole_characters)))
    return cut.select(*(F.col("text") if c == "text" else F.col(others[c]).alias(c) for c in docs.columns), "cut.kept", "cut.n_spans")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeats of 100 bytes or more:
    ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``."""
    cut = remove_repeats(ParquetTables(spark, tables_dir)("documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
