"""Token ids of unusual texts against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from rowsmith.llm import bpe, packing

BLANKS = [" " * 1_000_000, "\n" * 1_000_000, "\r\n" * 40_000, " " * 70_000]


@pytest.mark.parametrize("blanks", BLANKS, ids=["spaces", "line ends", "pairs", "fewer"])
def test_long_runs_of_blanks(blanks):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, bpe.VOCABULARY))
    for text in (blanks, f"{blanks}x", f"a{blanks}é {blanks}", f"a{blanks}<|endoftext|>{blanks}1", f"{blanks}\x1c.", f"{blanks}\x1c{blanks}　!"):
        ids = packing.encode(text, os.path.join(folder, packing.VOCABULARY)).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
