"""Concatenate-and-cut packing: all documents in a row, cut every ``length`` tokens.

Two passes, no shuffle. The first tokenizes each document once and writes its ids next to the
number of the partition that made them and the tokens before it in that partition. Sums of the
partition totals, one row per partition, then place every document in one global token sequence.
The second pass cuts at multiples of ``length``: a document that crosses a boundary has a piece on
either side, and only the last sequence needs padding.

The ids are written to the shared folder before any offset is taken, so a lost executor cannot
change an offset that was already used.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsmith.llm import textbytes
from rowsmith.session import new_work_dir, ship_library, tidy
from rowsmith.sources import ParquetTables

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# Splits text into the pieces within which byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The splitter gives up on a million blanks in a row. Runs of this many are split off before.
MANY_BLANKS = re.compile(r"[^\S\x1c-\x1f]{65536,}")

TOKENS = "doc_id long, ids binary, n_tokens long, part int, part_start long"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@functools.cache
def load_encoding(path: str, pattern: str = SPLIT_PATTERN):
    """The byte-level BPE whose merge ranks are in the file at ``path``, for words that ``pattern`` splits."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str, vocabulary: str) -> np.ndarray:
    """The ids of ``text``. A long run of blanks is a word of its own, except that its last blank belongs to
    the word after it."""
    parts, at = [], 0
    for run in MANY_BLANKS.finditer(text):
        last = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        parts.append(load_encoding(vocabulary).encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(load_encoding(vocabulary, r"\s+").encode_to_numpy(text[run.start() : end]))
        at = end
    parts.append(load_encoding(vocabulary).encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts) if at else parts[0]


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, part, part_start)``; ids are little-endian unsigned 32-bit."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in (piece for whole in batches for piece in textbytes.pieces(whole, "text")):
            ids, counts, starts = [], [], []
            for text in batch.column("text"):
                encoded = encode(text.as_py() or "", vocabulary)
                ids.append(np.append(encoded, END_OF_DOCUMENT).astype("<u4").tobytes())
                counts.append(len(encoded) + 1)
                starts.append(before)
                before += counts[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64())],
                names=["doc_id", "ids", "n_tokens", "part", "part_start"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy(run), TOKENS)


def cut(tokens: DataFrame, length: int) -> DataFrame:
    """The pieces of documents that have a global ``begin``."""
    ship_library(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids, total, begin in zip(*(batch.column(c) for c in ("doc_id", "ids", "n_tokens", "begin")), strict=True):
                doc, ids, total, begin = doc.as_py(), memoryview(ids.as_buffer()), total.as_py(), begin.as_py()
                at = 0
                while at < total:
                    sequence, offset = divmod(begin + at, length)
                    n = min(length - offset, total - at)
                    rows.append((doc, at, n, zlib.crc32(ids[4 * at : 4 * (at + n)]), total, sequence, offset))
                    at += n
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    return tokens.select("doc_id", "ids", "n_tokens", "begin").mapInArrow(tidy(run), PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in the packed sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is its
    closing id alone. Rows with the same or no ``doc_id`` are packed as documents of their own. An
    empty table gives no pieces. ``vocabulary`` is the file of merge ranks; it must be readable on
    every executor.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")
    tokenize(docs, vocabulary).write.parquet(path)
    tokens = spark.read.schema(TOKENS).parquet(path)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass: small enough for one task and for every executor.
    places = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_begin"))
    placed = tokens.join(F.broadcast(places), "part").withColumn("begin", F.col("part_begin") + F.col("part_start"))
    return cut(placed, length)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(ParquetTables(spark, tables_dir)("documents"), vocabulary)
