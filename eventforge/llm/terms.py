"""Plain words of texts, as byte strings: runs of digits, letters and all characters outside ASCII, with A-Z folded to a-z."""

from __future__ import annotations

from collections.abc import Iterator

#: What each byte becomes: itself in a word, in lower case, or a space.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: str | None) -> bytes:
    """``text`` in UTF-8 with all characters that are not part of a word as spaces; null counts as empty."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED)


def words(text: str | None, piece: int = 1_000_000) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists that each cover about ``piece`` bytes, so that a very long text stays small in memory."""
    plain, start = folded(text), 0
    while start < len(plain):
        end = plain.find(b" ", start + piece)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
