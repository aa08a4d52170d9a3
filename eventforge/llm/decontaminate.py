"""Benchmark decontamination by q-gram filtering and banded alignment.

A benchmark item leaks into a document when a passage of the item of about
``PASSAGE`` characters occurs there with few edits.  Texts are compared in a
plain form: ASCII letters in lower case, punctuation of any script removed,
white space as single spaces.

Two strings of n characters within k edits share at least n - q + 1 - k*q of
their q-grams, and the shared ones lie on neighbouring diagonals.  Documents
are therefore searched for places dense in benchmark q-grams, the q-grams
there are counted per item in overlapping diagonal bands, and every passage of
the item that reaches the bound in a band is aligned, wherever it starts.  This
loses no match.  Long stretches that only repeat themselves are shortened first,
as each of their passages needs to be compared once.

Documents are never shuffled.  The benchmark is sent to the tasks in blocks
of bounded size.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import text_udf
from .words import slices

Q = 8
PASSAGE = 100
EDITS = 6
#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 8_000_000
#: Shorter items carry too little text to show a leak.
LEAST_CHARS = 25

FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\v\f\r" else b for b in range(256))
DROPPED = bytes(b for b in range(33, 128) if not chr(b).isalnum())
#: Punctuation outside ASCII, such as typographic quotes and dashes; there is none beyond U+1FFFF.
MARKS = re.compile("[" + "".join(c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c)[0] == "P") + "]")
SPACES = re.compile(r"[^\S\x00-\x7f]")
MIX = np.uint64(0x9E3779B97F4A7C15)
SIEVE_BITS = 21
#: Passages aligned at once.
ALIGNED = 20_000
GAP = b"\0" * (PASSAGE + EDITS + Q)
#: Text that repeats itself after up to so many bytes is searched once.
LONGEST_PERIOD = 16
#: Pairs of equal q-grams compared at once.
PAIRS = 3_000_000


def ascii_marks(text: str) -> str:
    """``text`` with an ASCII character in place of each other punctuation mark and space."""
    return text if text.isascii() else SPACES.sub(" ", MARKS.sub("!", text))


def plain(text: str) -> bytes:
    """The form in which texts are compared, in UTF-8."""
    return b" ".join(ascii_marks(text).encode("utf-8", "replace").translate(FOLD, DROPPED).split())


def plain_positions(text: str) -> np.ndarray:
    """For each byte of ``plain(text)`` the code point of ``text`` that it comes from."""
    raw = np.frombuffer(ascii_marks(text).encode("utf-8", "replace"), np.uint8)
    at = np.flatnonzero(~np.isin(raw, np.frombuffer(DROPPED, np.uint8)))
    space = np.frombuffer(FOLD, np.uint8)[raw[at]] == 32
    last = len(space) - int(space[::-1].argmin()) if len(space) and not space.all() else 0  # no space at the end
    keep = (~space | np.append(False, ~space[:-1])) & (np.arange(len(space)) < last)
    at = at[keep]
    return np.cumsum((raw & 0xC0) != 0x80)[at] - 1


def grams_of(b: bytes) -> np.ndarray:
    """All q-grams of eight bytes, each as one unsigned integer."""
    grams = np.empty(max(0, len(b) - Q + 1), np.uint64)
    for s in range(min(Q, len(grams))):
        grams[s::Q] = np.frombuffer(b, "<u8", (len(b) - s) // Q, s)
    return grams


def without_repeats(b: bytes) -> np.ndarray:
    """The positions of ``b`` that are left when the middle of each long periodic stretch is taken out.

    Enough of both ends stays for every different passage that the stretch
    takes part in, and for the first and the last place where it occurs.
    """
    at, keep = np.arange(len(b)), len(GAP) + 2 * LONGEST_PERIOD
    for period in range(1, LONGEST_PERIOD + 1):
        text = np.frombuffer(b, np.uint8)[at]
        breaks = np.flatnonzero(np.concatenate([[True], text[period:] != text[:-period], [True]])) if len(text) > period else np.empty(0, np.int64)
        kept = np.ones(len(at), bool)
        for k in np.flatnonzero(np.diff(breaks) > 2 * keep + period):
            start, size = breaks[k] + keep, breaks[k + 1] - breaks[k] - 2 * keep
            kept[start:start + size // period * period] = False
        at = at[kept]
    return at


def sieve_slot(grams: np.ndarray) -> np.ndarray:
    return (grams * MIX) >> np.uint64(64 - SIEVE_BITS)


def least_edits(patterns: np.ndarray, text: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Edits of each pattern against ``text`` within ``width`` diagonals from ``low``, and the best end diagonal."""
    columns = np.arange(width)
    cost = np.zeros((len(patterns), width), np.int32)
    for i in range(patterns.shape[1]):
        at = np.clip(low[:, None] + i + columns, 0, len(text) - 1)
        step = cost + (text[at] != patterns[:, i:i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - columns, axis=1) + columns
    best = cost.argmin(axis=1)
    return cost[np.arange(len(cost)), best], best


class PassageIndex:
    """The q-grams of a block of benchmark items.

    A passage may start anywhere in an item and has ``PASSAGE`` characters, or all of a shorter item.
    """

    def __init__(self, items: list[tuple[str, str]]):
        plains = [(i, np.frombuffer(b, np.uint8)[without_repeats(b)].tobytes()) for i, text in items if len(b := plain(text or "")) >= LEAST_CHARS]
        self.items, texts = [i for i, _ in plains], [b for _, b in plains]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.size = np.array([len(b) for b in texts], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.length = np.minimum(self.size, PASSAGE)
        self.budget = self.length * EDITS // PASSAGE
        self.bound = np.maximum(1, self.length - Q + 1 - self.budget * Q)
        grams = [grams_of(b) for b in texts]
        every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order] if grams else order
        self.offset = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.sieve = np.zeros(2**SIEVE_BITS, bool)
        self.sieve[sieve_slot(self.grams)] = True

    def candidates(self, item: np.ndarray, diagonal: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, lowest diagonal and start of every passage that shares enough q-grams within a band."""
        half, least = np.maximum(self.budget, 1), int(diagonal.min())
        longest, bands = int(self.size.max()), int(diagonal.max()) - least + 2
        band = (diagonal - least) // half[item] + 1  # bands of twice the budget, each overlapping the next by half
        key = item * bands + band
        key, offset = np.divmod(np.unique(np.concatenate([key, key - 1]) * longest + np.concatenate([offset, offset])), longest)
        item, band = np.divmod(key, bands)
        # The passages that hold a q-gram and the next ones up to the bound start in one range; both its ends grow along a band.
        last = np.arange(len(key)) + self.bound[item] - 1
        full = last < len(key)
        last = np.minimum(last, len(key) - 1)
        low = np.maximum(offset[last] - (self.length[item] - Q), 0)
        high = np.minimum(offset, (self.size - self.length)[item])
        kept = np.flatnonzero(full & (key[last] == key) & (low <= high))
        key, item, band, low, high = key[kept], item[kept], band[kept], low[kept], high[kept]
        follows = np.append(False, key[1:] == key[:-1])[:len(key)]
        low = np.where(follows, np.maximum(low, np.roll(high, 1) + 1), low)
        n = np.maximum(high - low + 1, 0)
        start = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.repeat(item, n), np.repeat((band - 1) * half[item] + least, n), start

    def matches(self, b: bytes) -> np.ndarray:
        """Rows of item, start, end and edits of all passages in ``b``; starts may be off by the edit budget."""
        none = np.empty((0, 4), np.int64)
        if len(b) < Q or not self.items:
            return none
        grams = grams_of(b)
        hit = self.sieve[sieve_slot(grams)]
        near = np.append(0, np.cumsum(hit))
        span = int((self.length + self.budget).max())
        ends = np.minimum(np.arange(len(hit)) + span, len(hit))
        dense = np.flatnonzero(near[ends] - near[:-1] >= self.bound.min())
        if not len(dense):
            return none
        cover = np.zeros(len(hit) + 1, np.int32)
        np.add.at(cover, dense, 1)
        np.add.at(cover, ends[dense], -1)
        at = np.flatnonzero(hit & (np.cumsum(cover[:-1]) > 0))
        row = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[row] == grams[at]
        at, row = at[same], row[same]
        if not len(at):
            return none
        n = self.count[row]
        if n.sum() > PAIRS and len(b) > 4 * len(GAP):
            return self.matches_in_parts(b)
        post = np.repeat(self.first[row] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        item, low, start = self.candidates(self.item[post], np.repeat(at, n) - self.offset[post], self.offset[post])
        found, text = [none], np.frombuffer(b, np.uint8)
        for size in np.unique(self.length[item]):
            mine = np.flatnonzero(self.length[item] == size)
            for part in np.split(mine, range(ALIGNED, len(mine), ALIGNED)):
                patterns = self.text[(self.begin[item[part]] + start[part])[:, None] + np.arange(size)]
                where = low[part] + start[part]
                edits, best = least_edits(patterns, text, where, 2 * max(1, int(size) * EDITS // PASSAGE) + 1)
                good = edits <= self.budget[item[part]]
                begin = (where + best)[good]
                found.append(np.column_stack([item[part][good], np.maximum(begin, 0), np.minimum(begin + size, len(b)), edits[good]]))
        return np.concatenate(found)

    def matches_in_parts(self, b: bytes) -> np.ndarray:
        """``matches`` of a text that shares very many q-grams with the items: without its repeats, or else in two halves."""
        kept = without_repeats(b)
        if len(kept) < len(b):
            item, start, end, edits = self.matches(np.frombuffer(b, np.uint8)[kept].tobytes()).T
            return np.column_stack([item, kept[start], kept[end - 1] + 1, edits])
        half = len(b) // 2
        return np.concatenate([self.matches(b[:half + len(GAP)]), self.matches(b[half:]) + [0, half, half, 0]])

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The leaks of each text, one per item, with code-point offsets."""
        result: list[list[dict]] = [[] for _ in texts]
        for s in slices(texts):
            forms = [plain(t) for t in texts[s]]
            sizes = np.array([len(f) for f in forms])
            starts = np.cumsum(sizes + len(GAP)) - sizes - len(GAP)
            item, start, end, edits = self.matches(GAP.join(forms)).T
            doc = np.searchsorted(starts, (start + end) // 2, "right") - 1
            order = np.lexsort((item, doc))
            doc, item, edits = doc[order], item[order], edits[order]
            start, end = np.maximum(start[order] - starts[doc], 0), np.minimum(end[order] - starts[doc], sizes[doc])
            first = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(item, prepend=-1))
            if not len(first):
                continue
            spans = (doc[first], item[first], np.minimum.reduceat(start, first), np.maximum.reduceat(end, first), np.minimum.reduceat(edits, first))
            last, at = -1, np.empty(0, np.int64)
            for d, i, a, b, e in zip(*map(np.ndarray.tolist, spans), strict=True):
                if d != last:
                    last, at = d, plain_positions(texts[s][d])
                result[s.start + d].append({"item": self.items[i], "start": int(at[a]), "end": int(at[b - 1]) + 1, "edits": e})
        return result


def leaks(text: Column, items: list[tuple[str, str]]) -> Column:
    """Column ``array<struct<item, start, end, edits>>``: the items that leak into ``text``.

    The span covers all passages found; ``edits`` is the least of any passage.
    """
    @text_udf("array<struct<item: string, start: int, end: int, edits: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(items)
        for texts in batches:
            yield pd.Series(index.search([t or "" for t in texts]), dtype=object)

    return search(text)


def benchmark_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> list[list[tuple[str, str]]]:
    """The benchmark's items, as text, in blocks of about ``BLOCK_CHARS`` characters."""
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.length(text) >= LEAST_CHARS)
    blocks = -(-(rows.agg(F.sum(F.length(text))).first()[0] or 0) // BLOCK_CHARS)
    block = F.pmod(F.xxhash64(text), F.lit(blocks))
    return [[tuple(r) for r in rows.where(block == b).collect()] for b in range(blocks)]


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """One row per document and leaked item: ``doc_id, item, start, end, edits``.

    Null and empty texts have no leaks, and items under ``LEAST_CHARS``
    characters are not searched for.
    """
    empty = docs.sparkSession.createDataFrame([], "doc_id long, item string, start int, end int, edits int")
    found = [docs.select(F.col("doc_id").cast("long"), F.explode(leaks(F.col(text), b)).alias("leak")).select("doc_id", "leak.*") for b in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else empty


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaks."""
    return reduce(lambda d, b: d.where(F.size(leaks(F.col(text), b)) == 0), benchmark_blocks(benchmark), docs)
