"""Encoding texts with byte-level BPE, each distinct word once while it is remembered."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: How byte-level BPE vocabularies of 50k pieces divide text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two other non-space characters always starts a new piece, so texts can be cut there.
WORD_GAP = re.compile(r" (?<=\S )(?=\S)")
REMEMBERED = 400_000
#: Longer words are rare, and take too much memory to be remembered.
LONGEST = 200


def word_encoder(encode: Callable[[str], bytes], split: str = SPLIT) -> Callable[[str], bytes]:
    """A function from a text to its joined codes, where ``encode`` gives the code of one piece.

    Most words come again soon, so the codes of recent words and pieces are kept.
    """
    import regex

    pieces = regex.compile(split).findall
    short = lru_cache(REMEMBERED)(encode)
    piece = lambda p: short(p) if len(p) <= LONGEST else encode(p)
    divided = lambda w: b"".join(map(piece, pieces(w)))
    word = lru_cache(REMEMBERED)(lambda w: divided(" " + w))

    def code(text: str) -> bytes:
        first, *others = WORD_GAP.split(text)
        if max(map(len, others), default=0) > LONGEST:
            return divided(first) + b"".join(word(w) if len(w) <= LONGEST else divided(" " + w) for w in others)
        return divided(first) + b"".join(map(word, others))

    return code


#: Pieces within words, such as punctuation, that are remembered as well.
COMMON = 20_000
#: Characters of text that are encoded together.
CHARS = 8_000_000
#: Kinds of bytes in UTF-8 text: ASCII letters, ASCII digits, the other ASCII characters, and parts of longer characters.
LETTER, DIGIT, OTHER, LONGER = range(4)
KINDS = np.array([LETTER if bytes([b]).isalpha() else DIGIT if bytes([b]).isdigit() else OTHER if b < 128 else LONGER for b in range(256)], np.uint8)
#: Bytes with which no white space starts, in any script.
SOLID = np.array([0x20 < b < 0x7F or b > 0xC2 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


def word_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in the joined bytes of texts, which end at ``ends``, where ``SPLIT`` always starts a new piece.

    These are the ends of runs of ASCII letters or digits, and spaces before
    something else than white space.  As ``SPLIT`` looks ahead for white space
    only, a text cut there has the same pieces.
    """
    kinds, start = KINDS[text], np.zeros(len(text) + 1, bool)
    before, here = kinds[:-1], kinds[1:]
    start[1:-1] = (before < OTHER) & (here != before) & (here != LONGER)
    spaces = np.flatnonzero(text[:-1] == 0x20)
    spaces = spaces[SOLID[text[spaces + 1]]]
    last = np.zeros(len(text) + 1, bool)
    last[ends] = True
    start[spaces[~last[spaces + 1]]] = True
    return np.flatnonzero(start | last)


def batch_encoder(encode: Callable[[str], bytes]) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """A function from texts to their joined codes, where ``encode`` gives the code of one piece of ``SPLIT``.

    Texts are taken together up to ``CHARS`` characters, and each distinct
    word in them is looked up once.  The codes of recent words are kept.
    """
    import regex

    pieces, known = regex.compile(SPLIT).findall, {}
    short = lru_cache(COMMON)(encode)
    piece = lambda p: short(p) if len(p) <= LONGEST else encode(p)

    def together(texts: list[str]) -> Iterator[bytes]:
        data = [t.encode("utf-8", "replace") for t in texts]
        ends, joined = np.cumsum([0, *map(len, data)]), b"".join(data)
        starts = word_starts(np.frombuffer(joined, np.uint8), ends)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined)]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, buffers).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in known]
        if len(known) + len(new) > 2 * REMEMBERED:
            recent = {w: known[w] for w in distinct if w in known}
            known.clear()
            known.update(recent)
        known.update((w, b"".join(map(piece, pieces(w.decode())))) for w in new)
        codes = pa.array(map(known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        for w in new:
            if len(w) > LONGEST:
                del known[w]
        _, places, code = codes.buffers()
        at = np.frombuffer(places, np.int64)[np.searchsorted(starts, ends)].tolist()
        yield from (code[a:b].to_pybytes() for a, b in zip(at, at[1:]))

    def codes(texts: Iterable[str]) -> Iterator[bytes]:
        run, size = [], 0
        for t in texts:
            run.append(t)
            size += len(t)
            if size >= CHARS:
                yield from together(run)
                run, size = [], 0
        if run:
            yield from together(run)

    return codes


def slices(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``chars`` characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
