"""Byte-level BPE: encoding with a file of ranks, and decoding.

A text is cut by the vocabulary's split pattern.  Each distinct piece starts
as an array of single bytes; the neighbouring pair whose union has the least
rank is merged until no union is in the vocabulary.  Decoding looks up the
bytes of each id and joins them, so a decoded text equals the original.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column

from .storage import text_udf
from .words import SPLIT, word_encoder


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: lines of a base64 piece and its rank, which is also its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


#: From this length on, the next pair to merge comes from a heap instead of a search through all pairs.
LONG = 200


def merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one long piece, in time almost proportional to its length."""
    end = len(piece)
    after, before = list(range(1, end + 1)), list(range(-1, end))  # where the parts next to the one at each place start
    waiting = [ranks.get(piece[i:i + 2]) for i in range(end)]
    waiting[-1] = None
    pairs = [(r, i) for i, r in enumerate(waiting) if r is not None]
    heapify(pairs)

    def offer(i: int) -> None:
        middle = after[i]
        waiting[i] = r = ranks.get(piece[i:after[middle]]) if middle < end else None
        if r is not None:
            heappush(pairs, (r, i))

    while pairs:
        r, i = heappop(pairs)
        if waiting[i] != r:  # one of its parts has changed since
            continue
        gone = after[i]
        after[i], waiting[gone] = after[gone], None
        before[after[i]] = i
        offer(i)
        if i:
            offer(before[i])
    found, i = [], 0
    while i < end:
        found.append(ranks[piece[i:after[i]]])
        i = after[i]
    return found


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) >= LONG:
        return merged_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = len(ranks) + 1
    unions = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while unions and (least := min(unions)) < none:
        i = unions.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del unions[i]
        if i:
            unions[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(unions):
            unions[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


@lru_cache(1)
def text_encoder(ranks_file: str, split: str) -> Callable[[str], bytes]:
    """A function from a text to its ids; it and the words it remembers serve all tasks of a worker process."""
    ranks = read_ranks(ranks_file)
    return word_encoder(lambda piece: array("I", merged(piece.encode("utf-8", "replace"), ranks)).tobytes(), split)


@lru_cache(1)
def id_decoder(ranks_file: str) -> Callable[[bytes], bytes]:
    """A function from ids to the bytes they stand for."""
    ranks = read_ranks(ranks_file)
    piece = sorted(ranks, key=ranks.__getitem__).__getitem__
    return lambda ids: b"".join(map(piece, array("I", ids)))


def encode(text: Column, ranks_file: str, split: str = SPLIT) -> Column:
    """The ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty.

    Strings of special tokens are ordinary text.
    """
    @text_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        code = text_encoder(ranks_file, split)
        return pd.Series([code(t or "") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that ``ids``, as ``encode`` returns them, stand for; null stays null."""
    @text_udf("binary")
    def text(codes: pd.Series) -> pd.Series:
        back = id_decoder(ranks_file)
        return pd.Series([None if c is None else back(c) for c in codes], dtype=object)

    return text(ids)


def round_trip(text: Column, ranks_file: str, split: str = SPLIT) -> Column:
    """Column ``struct<ids, decoded>``: what ``encode`` returns, and the bytes decoded from it, in one pass."""
    @text_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        code, back = text_encoder(ranks_file, split), id_decoder(ranks_file)
        ids = [code(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [back(i) for i in ids]}, dtype=object)

    return both(text)
