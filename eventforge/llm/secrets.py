"""Secret scanning with structural confirmation.

Three plain patterns find assignments of passwords and tokens, cloud access
keys and long hexadecimal strings.  Beside them, every long base64 or hex run
is decoded, and reported only if the bytes really are key material:

* ``der``: an ASN.1 sequence whose nested lengths fill it exactly and whose
  version and fields are those of a private key (RSA, DSA, EC or PKCS #8);
* ``openssh``: the private-key container of OpenSSH, with its length-prefixed
  fields inside the data;
* ``signed``: a signed token, three dot-separated parts whose first one is a
  JSON header naming an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .storage import text_udf

#: The order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "der", "openssh", "signed")

KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: How the lines of a key end: as in files, indented as in YAML, or spelled out as in JSON strings.
LINE_END = r"(?:\r?\n[\x20\t]*|(?:\\r)?\\n)"
#: Base64 in lines of 60 characters and more with a last line of any length, or in one run; also hex of either case.
ENCODED = re.compile(rf"(?:(?<=\\n)|(?<![A-Za-z0-9+/\\]))(?:(?:[A-Za-z0-9+/]{{60,}}{LINE_END})+[A-Za-z0-9+/]+|[A-Za-z0-9+/]{{40,}})={{0,2}}")
LINE_ENDS = re.compile(r"\\[rn]|\s+")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
OPENSSH = b"openssh-key-v1\0"
#: The tags of a private key's fields after its version: five or eight integers (DSA, RSA), an octet string (EC), or an algorithm and one (PKCS #8).
KEY_FIELDS = re.compile(rb"\x02{5}|\x02{8}\x30?|\x04\xa0?\xa1?|\x30\x04\xa0?[\xa1\x81]?")


def der_length(b: bytes, at: int) -> tuple[int, int] | None:
    """Where the value that starts at tag ``at`` begins and ends."""
    if at + 2 > len(b):
        return None
    n, start = b[at + 1], at + 2
    if n >= 128:
        size = n & 127
        if not 1 <= size <= 4 or start + size > len(b):
            return None
        n, start = int.from_bytes(b[start:start + size], "big"), start + size
    return (start, start + n) if start + n <= len(b) else None


def is_der_key(b: bytes) -> bool:
    """A sequence that fills ``b`` and holds a version, 0 or 1, and then the fields of a private key."""
    if b[:1] != b"\x30" or not (outer := der_length(b, 0)) or outer[1] != len(b) or b[outer[0]:outer[0] + 3] not in (b"\x02\x01\x00", b"\x02\x01\x01"):
        return False
    at, tags = outer[0] + 3, b""
    while at < len(b):
        if len(tags) > 9 or not (inner := der_length(b, at)):
            return False
        at, tags = inner[1], tags + b[at:at + 1]
    return bool(KEY_FIELDS.fullmatch(tags))


def is_openssh_key(b: bytes) -> bool:
    """The container's magic, then three length-prefixed fields and a key count."""
    if not b.startswith(OPENSSH):
        return False
    at = len(OPENSSH)
    for _ in range(3):
        if at + 4 > len(b):
            return False
        at += 4 + int.from_bytes(b[at:at + 4], "big")
    return at + 4 <= len(b) and 1 <= int.from_bytes(b[at:at + 4], "big") <= 16


def decoded(run: str) -> list[bytes]:
    """The bytes a run may stand for, read as hex and as base64."""
    found, run = [], LINE_ENDS.sub("", run)
    for decode in (binascii.unhexlify, lambda s: base64.b64decode(s + "=" * (-len(s) % 4), validate=True)):
        try:
            found.append(decode(run))
        except ValueError:
            pass
    return found


def key_in(run: str) -> tuple[int, str] | None:
    """Length and kind of the key that ``run`` holds; its last line may be a word of the text that follows the key."""
    ends = [m.start() for m in LINE_ENDS.finditer(run)]
    for size in (len(run), *ends[-1:]):
        for b in decoded(run[:size]):
            if kind := "der" if is_der_key(b) else "openssh" if is_openssh_key(b) else None:
                return size, kind
    return None


def is_signed_token(token: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode((part := token.split(".")[0]) + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):  # no header nests that deeply
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All spans as (start, end, kind) in code points, by start and then kind."""
    spans = []
    low = text.lower()
    if any(w in low for w in KEY_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    for m in ENCODED.finditer(text):
        if key := key_in(m[0]):
            spans.append((m.start(), m.start() + key[0], key[1]))
    if "eyJ" in text:
        spans += [(*m.span(), "signed") for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_spans(text: Column) -> Column:
    """Column ``array<struct<kind, start, end>>`` of the secrets in ``text``.

    Offsets count code points; the end is exclusive.  A null text has none.
    """
    @text_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(t or "")] for t in texts], dtype=object)

    return scan(text)
