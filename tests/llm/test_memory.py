"""What Python tasks hold at once while they read long texts. All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from rowsmith.llm import phrases, repeats, textbytes


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def letters(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.frombuffer(b"abcdefgh  ", np.uint8), n)


def test_words_of_long_texts_are_hashed_a_block_at_a_time():
    data = letters(2_000_000, 1)
    data[500_000:900_000] = ord("x")  # one word longer than a block
    starts, ends, text = textbytes.words(data, np.array([0, len(data)]))
    got = []
    assert peak_mb(lambda: got.append(next(phrases._phrases(data, starts, ends, text == 0, np.zeros(len(starts), np.uint64))))) < 40
    whole = textbytes.substring_hashes(textbytes.prefix_sums(data), starts, ends)
    assert (got[0][1] == textbytes.mixed(whole)).all()


def test_fragments_are_put_into_columns_some_at_a_time():
    n = repeats.ORDER_ROWS
    texts = pa.array([letters(140, i % 1000).tobytes() for i in range(n)], pa.binary())
    got = []
    assert peak_mb(lambda: got.append(repeats.repeated_windows(np.zeros(n, np.int64), np.arange(n), np.full(n, 40), texts, 100))) < 50
    # Each of the 1000 texts comes first once; every later window is a repeat.
    found, columns = got[0]
    assert columns == 41 and not found[:1000].any() and found[1000:].all()
