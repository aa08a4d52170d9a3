"""Token counts of texts of any length, exactly as the ``tokenizers`` library counts them.

Ordinary texts are counted word by word.  The library holds much more for each
token than the text itself, so a huge text is encoded in overlapping chunks,
with the offsets of their tokens, and the chunks are spliced where they agree.

A splice is right at a place where a word starts in both chunks, if

* the later chunk had a word before it, and
* the earlier chunk goes on for longer than any special token or contraction.

The split pattern and the search for special tokens only look ahead, so up to
there the earlier chunk is divided like the whole text, and from there on both
are divided alike.  Where an overlap has no such place, as within a very long
word, it is doubled until it has one or the text ends.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column

from .storage import text_udf
from .token_files import byte_letters
from .words import word_encoder

#: Longer texts are encoded in chunks.
CHUNK = 50_000
OVERLAP = 500
#: The longest contraction that the split pattern knows, such as 'll.
CONTRACTION = 3


class TokenCounter:
    """Counts the tokens of texts with a byte-level BPE tokenizer file; special tokens in a text count as one."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        self.tokenizer, self.chunk, self.overlap = Tokenizer.from_file(path), chunk, overlap
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        made = json.loads(self.tokenizer.to_str())
        split = made["pre_tokenizer"] or {}
        added = made["added_tokens"]
        #: Whether texts are divided by the common pattern alone, looking ahead only.
        self.ahead = (made["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
                      and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added) or r"(?!)")
        self.margin = max([CONTRACTION, *(len(t["content"]) for t in added)])
        model, letters = self.tokenizer.model, byte_letters()
        spelled = lambda piece: piece.encode("utf-8", "replace").decode("latin-1").translate(letters)
        self.marks = word_encoder(lambda piece: bytes(len(model.tokenize(spelled(piece)))))

    def count(self, text: str) -> int:
        if not self.ahead:
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if len(text) > self.chunk:
            return self.spliced(text)
        if self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return len(self.marks(text))

    def starts(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Where the words of ``text[begin:end]`` start, how many tokens stand before each, and all its tokens."""
        code = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(code.word_ids, np.int64), prepend=-1))
        offsets = code.offsets
        return np.array([offsets[i][0] for i in first], np.int64) + begin, first, len(code)

    def spliced(self, text: str) -> int:
        """The tokens of a huge text: those of each chunk between its two splices."""
        begin, end = 0, min(self.chunk + self.overlap, len(text))
        words, before, size = self.starts(text, begin, end)
        total, skipped = 0, 0
        while end < len(text):
            overlap = self.overlap
            later = end - overlap
            next_end = min(later + self.chunk + overlap, len(text))
            next_words, next_before, next_size = self.starts(text, later, next_end)
            while not len(common := np.intersect1d(words[words <= end - self.margin], next_words[1:])) and end < len(text):
                overlap *= 2
                end = min(end + overlap, len(text))
                words, before, size = self.starts(text, begin, end)
                if end >= next_end:
                    next_end = min(end + self.chunk, len(text))
                    next_words, next_before, next_size = self.starts(text, later, next_end)
            if not len(common):
                break
            total += int(before[np.searchsorted(words, common[0])]) - skipped
            skipped = int(next_before[np.searchsorted(next_words, common[0])])
            begin, end, words, before, size = later, next_end, next_words, next_before, next_size
        return total + size - skipped


@lru_cache(1)
def counter(path: str) -> TokenCounter:
    """The counter of a file; it and the words it remembers serve all tasks of a worker process."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """How many tokens ``text`` has, without any that frame a text; null counts as empty."""
    @text_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        found = counter(tokenizer_file)
        return pd.Series([found.count(t or "") for t in texts], dtype="int64")

    return count(text)
