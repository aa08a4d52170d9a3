"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A fingerprint holds 64 majority votes of the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  To find
fingerprints within a small distance, each is cut into two segments of 32
bits, and every value in a small Hamming ball around each segment is entered
in a table together with the other, unchanged segment.  Two fingerprints
within the distance meet under at least one entry, where their complete
distance is verified.

All members of an entry are linked to the one nearest to it instead of to
each other, so a large group of copies costs a fixed number of rows per
distinct fingerprint and never all its pairs.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .components import components
from .storage import stored, text_udf

SEED = 42
CHUNK = 65_536


def fingerprint_of(text: str, words: int) -> int:
    """The 64-bit fingerprint of a text as a signed integer; 0 without words.

    ASCII letters fold to lower case and ASCII white space divides words.  A
    text of fewer words than a shingle counts as one shingle.
    """
    from xxhash import xxh64_intdigest

    seen = text.encode("utf-8", "replace").lower().split()
    if not seen:
        return 0
    shingles = map(b" ".join, zip(*(islice(seen, k, None) for k in range(words)))) if len(seen) >= words else iter([b" ".join(seen)])
    hashes, votes, n = map(xxh64_intdigest, shingles, repeat(SEED)), np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, CHUNK), np.uint64)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of ``text`` over shingles of ``words`` words; null counts as empty."""
    @text_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", words) for t in texts], dtype="int64")

    return simhash(text)


def ball_masks(max_distance: int) -> list[int]:
    """Bit masks of the Hamming balls within each segment that make all pairs within the distance meet."""
    radius = -(-max_distance // 2)
    masks = [0] + [sum(1 << b for b in bits) for low in (0, 32) for r in range(1, radius + 1) for bits in combinations(range(low, low + 32), r)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between distinct values of ``fp`` that connect all pairs within ``max_distance`` bits (at most 3)."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the maximum distance must be 0 to 3 bits")
    masks = F.array(*map(F.lit, ball_masks(max_distance)))
    table = fingerprints.select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("entry"))
    off = F.bit_count(F.col("fp").bitwiseXOR(F.col("entry")))
    nearest = F.first("fp").over(W.partitionBy("entry").orderBy(off, "fp"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return table.select(F.col("fp").alias("a"), nearest.alias("b")).where((F.col("a") != F.col("b")) & (distance <= max_distance))


def near_duplicates(docs: DataFrame, text: str = "text", words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fp, component_id``.

    Fingerprints are linked when they differ in at most ``max_distance``
    bits.  ``component_id`` is the least ``doc_id`` reachable over links; it
    is null only if no row of the component has a ``doc_id``.  Texts without
    words have fingerprint 0 and are linked like any other.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col(text), words).alias("fp")), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = distinct.join(components(near_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp"), "fp", "left")
    roots = stored(roots.select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "fingerprint_roots")
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(roots.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
